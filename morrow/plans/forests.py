"""Random forest forecasting jobs, from the log to stored results (see `morrow.plans.reports`)."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from morrow.functions.intervals import WEEK, Interval
from morrow.models.forest.importance import errors_without, impurity_shares
from morrow.models.forest.personal import fit_and_predict, refit_and_predict
from morrow.models.forest.pooled import PooledForest
from morrow.models.forest.replay import refit_pooled
from morrow.models.forest.rules import DEFAULT_RULE_DEPTH, fit_tree_rules
from morrow.models.forest.search import (
    CLASSIFIER_GRID,
    REGRESSOR_GRID,
    Grid,
    grid_search,
)
from morrow.models.forest.settings import ForestSettings
from morrow.models.selection import best_settings, reuse_search
from morrow.operators import metrics
from morrow.operators.classes import count_classes, has_min_class_rows
from morrow.operators.impute import Technique
from morrow.operators.splits import PRED, TRAIN, VAL, in_split, assign_validation_split
from morrow.plans.prepare import (
    TABULAR_CLASSES,
    TABULAR_VALUES,
    Preparation,
    build_prepared_sets,
    supervised_table,
)
from morrow.plans.reports import store_forecast, store_results
from morrow.sources.tables import write_parquet
from morrow.sources.workspace import checkpoint, scratch

PLAIN_CLASSIFIER = ForestSettings()
BALANCED_CLASSIFIER = ForestSettings(balanced=True)
POOLED_REGRESSOR = ForestSettings("squared", max_features="all")
# Backtests refit repeatedly, so their pooled trees are pruned and sample few features.
PRUNED_REGRESSOR = ForestSettings("squared", max_depth=10, min_leaf=4)
# Each person has only a few dozen days of data, so per-person trees are kept small.
PERSONAL_SQUARED = replace(POOLED_REGRESSOR, max_depth=3, min_split=10, min_leaf=4)
PERSONAL_ABSOLUTE = replace(PERSONAL_SQUARED, criterion="absolute")


def train_pooled(
    log: DataFrame,
    model_path: str,
    settings: ForestSettings = BALANCED_CLASSIFIER,
    how: Preparation = TABULAR_CLASSES,
) -> tuple[PooledForest, DataFrame]:
    """Fit and save a pooled forest on the training split; return it with the rows of all splits."""
    how.save(log.sparkSession, model_path)
    split_df = _prepare_pooled_rows(checkpoint(build_prepared_sets(log, how)), how)
    return (
        PooledForest.fit(split_df.filter(in_split(TRAIN)), [settings], path=model_path),
        split_df,
    )


def forecast_pooled(
    log: DataFrame,
    output: str,
    settings: ForestSettings = BALANCED_CLASSIFIER,
    how: Preparation = TABULAR_CLASSES,
) -> DataFrame:
    """Train, validate and forecast with a single pooled forest; return the scored rows.

    Also writes the ``model``, the validation ``daily_error`` and, for classification, the
    validation ``class_report``.
    """
    forest, split_df = train_pooled(log, f"{output}/model", settings, how)
    scored = store_results(forest.predict(split_df), output, how)
    val_df = scored.filter(in_split(VAL))
    write_parquet(metrics.daily_average_error(val_df), f"{output}/daily_error")
    if how.classes:
        write_parquet(metrics.classification_report(val_df), f"{output}/class_report")
    return scored


def explain_pooled(
    log: DataFrame,
    output: str,
    settings: ForestSettings = BALANCED_CLASSIFIER,
    how: Preparation = TABULAR_CLASSES,
) -> DataFrame:
    """Fit and save the same ``model`` as `forecast_pooled`; write and return its ``explanation``.

    For each ``feature``, ``importance`` is its mean share of a tree's training impurity decrease.
    ``mae_without`` is the validation MAE with the feature replaced by the person's mean, for
    comparison with the baseline ``val_mae``. Both errors are in target units.
    """
    forest, split_df = train_pooled(log, f"{output}/model", settings, how)
    split_counts = dict(split_df.groupBy("split").count().collect())
    target_scale = how.class_step if how.classes else 1
    ablation_errors = checkpoint(errors_without(forest, split_df.filter(in_split(VAL))))
    [baseline_mae] = ablation_errors.filter("position = -1").agg(F.max("mae")).first()
    features = how.feature_table(log.sparkSession)
    importances = features.join(impurity_shares(forest), "position", "left")
    explanation = importances.join(ablation_errors, "position", "left").select(
        "feature",
        *(
            lit(split_counts.get(s, 0)).cast("bigint").alias(f"{s}_rows")
            for s in (TRAIN, VAL)
        ),
        zeroifnull("importance").alias("importance"),
        (lit(baseline_mae).cast("double") * target_scale).alias("val_mae"),
        (col("mae") * target_scale).alias("mae_without"),
    )
    return write_parquet(explanation, f"{output}/explanation")


def tree_rules(
    log: DataFrame,
    max_depth: int = DEFAULT_RULE_DEPTH,
    how: Preparation = TABULAR_CLASSES,
) -> DataFrame:
    """`morrow.models.forest.rules.grow_rules` on the rows that `train_pooled` fits on.

    Each rule names its ``feature``; thresholds are z-scores within the person.
    """
    if not how.classes:
        raise ValueError("rules are grown for classes only")
    train_df = _prepare_pooled_rows(
        checkpoint(build_prepared_sets(log, how)), how
    ).filter(in_split(TRAIN))
    features = how.feature_table(log.sparkSession)
    rules = fit_tree_rules(train_df, max_depth).join(features, "position", "left")
    return rules.select(
        "node", "feature", "threshold", "row_count", "impurity", "predicted"
    )


def rescore(log: DataFrame, model_path: str, output: str) -> DataFrame:
    """Write and return a saved forest's ``forecast`` for a newer log, including unseen people."""
    spark = log.sparkSession
    forest = PooledForest.load(spark, model_path)
    how = Preparation.load(spark, model_path)
    pred_df = build_prepared_sets(log, how).filter(in_split(PRED))
    return store_forecast(forest.predict(pred_df), output, how)


def validate_classifier(
    log: DataFrame,
    output: str,
    settings: ForestSettings = PLAIN_CLASSIFIER,
    how: Preparation = TABULAR_CLASSES,
) -> tuple[PooledForest, DataFrame]:
    """Fit a pooled classifier, including rare classes, and evaluate it on the validation split.

    Writes the ``model``, its validation ``metrics`` and the ``class_report``.

    Returns:
        The forest and the report, which has a row for every class in either split.
    """
    split_df = checkpoint(
        assign_validation_split(build_prepared_sets(log, how), how.val_fraction)
    )
    train_df = split_df.filter(in_split(TRAIN))
    how.save(log.sparkSession, f"{output}/model")
    forest = PooledForest.fit(train_df, [settings], path=f"{output}/model")
    predictions = forest.predict(split_df.filter(in_split(VAL)))
    scored = checkpoint(predictions.withColumnRenamed("label", "actual"))
    rescaled = metrics.to_target_units(scored, how.class_step)
    write_parquet(metrics.error_metrics(rescaled, ["split"]), f"{output}/metrics")

    train_counts = train_df.groupBy("label").agg(count("*").alias("train_rows"))
    report = train_counts.join(metrics.class_scores(scored), "label", "full").fillna(0)
    return forest, write_parquet(report, f"{output}/class_report")


def tune_classifier(
    log: DataFrame,
    output: str,
    grid: Grid = CLASSIFIER_GRID,
    how: Preparation = TABULAR_CLASSES,
) -> DataFrame:
    """Run a grid search on the training rows of `train_pooled`; write and return the ``search``."""
    return _search_classifier(
        checkpoint(build_prepared_sets(log, how)), output, grid, how
    )


def tune_regressor(
    log: DataFrame,
    output: str,
    grid: Grid = REGRESSOR_GRID,
    how: Preparation = TABULAR_VALUES,
) -> DataFrame:
    """Run a grid search on all labeled days; write and return the ``search``."""
    train_df = checkpoint(build_prepared_sets(log, how).filter(in_split(TRAIN)))
    return write_parquet(
        grid_search(train_df, POOLED_REGRESSOR, grid), f"{output}/search"
    )


def forecast_personal(
    log: DataFrame,
    output: str,
    settings: ForestSettings = PERSONAL_SQUARED,
    how: Preparation = TABULAR_VALUES,
) -> DataFrame:
    """Train, validate and forecast with one forest per person; return the scored rows.

    To reuse a saved grid search, pass its `morrow.models.selection.best_settings`.
    """
    return _forecast_personal(build_prepared_sets(log, how), output, settings, how)


def tune_and_forecast_personal(
    log: DataFrame,
    output: str,
    grid: Grid = CLASSIFIER_GRID,
    how: Preparation = TABULAR_CLASSES,
    tuning_dir: str | None = None,
) -> DataFrame:
    """Run `forecast_personal` with balanced classes and the best settings from `tune_classifier`.

    Reuses the grid search saved in the output directory `tuning_dir` if given, or runs a new one.
    """
    prepared_df = checkpoint(build_prepared_sets(log, how))
    if tuning_dir:
        search = reuse_search(log.sparkSession, tuning_dir, output)
    else:
        search = _search_classifier(prepared_df, output, grid, how)
    return _forecast_personal(
        prepared_df, output, best_settings(search, BALANCED_CLASSIFIER), how
    )


def backtest(
    log: DataFrame,
    output: str,
    settings: ForestSettings = PERSONAL_SQUARED,
    how: Preparation = TABULAR_VALUES,
    refit_interval: Interval = WEEK,
    pooled: bool = False,
) -> DataFrame:
    """Run a walk-forward backtest without look-ahead, refitting every `refit_interval`.

    Fits one forest per person or, with `pooled`, a single forest that also scores unseen people.

    Imputation is causal and scaling is skipped, since its statistics would leak future data. Writes
    and returns the ``scored`` rows; ``metrics`` compares the forests with a persistence baseline.
    """
    supervised_df = supervised_table(
        log, replace(how, technique=Technique.CAUSAL, across_ids=False)
    )
    backtest_fn = refit_pooled if pooled else refit_and_predict
    with scratch(log.sparkSession, "backtest"):
        scored = backtest_fn(supervised_df, settings, refit_interval).select(
            *("id", "date", "refit_date", "train_rows", "train_mean"),
            col("features")[how.spec.lagged_column].alias("persistence"),
            col("label").alias("actual"),
            "predicted",
        )
        scored = write_parquet(scored, f"{output}/scored")
    predictions = scored.withColumnRenamed("predicted", "forest").unpivot(
        "actual", ["forest", "persistence"], "model", "predicted"
    )
    rescaled = (
        metrics.to_target_units(predictions, how.class_step)
        if how.classes
        else predictions
    )
    write_parquet(metrics.error_metrics(rescaled, ["model"]), f"{output}/metrics")
    return scored


def compare_criteria(log: DataFrame, how: Preparation = TABULAR_VALUES) -> DataFrame:
    """Return error metrics of per-person forests by ``criterion`` and split, on identical rows."""
    split_df = checkpoint(
        assign_validation_split(build_prepared_sets(log, how), how.val_fraction)
    )
    squared, absolute = (
        fit_and_predict(split_df, settings).withColumn(
            "criterion", lit(settings.criterion)
        )
        for settings in (PERSONAL_SQUARED, PERSONAL_ABSOLUTE)
    )
    scored = squared.unionByName(absolute).withColumnRenamed("label", "actual")
    return metrics.error_metrics(scored, ["criterion", "split"])


def _forecast_personal(
    prepared_df: DataFrame, output: str, settings: ForestSettings, how: Preparation
) -> DataFrame:
    split_df = assign_validation_split(prepared_df, how.val_fraction)
    return store_results(fit_and_predict(split_df, settings), output, how)


def _prepare_pooled_rows(df: DataFrame, how: Preparation) -> DataFrame:
    """Drop classes with too few rows to train on, then assign the validation split."""
    if how.classes:
        df = df.filter(
            in_split(PRED) | has_min_class_rows("label", count_classes(df, "label"))
        )
    return checkpoint(assign_validation_split(df, how.val_fraction))


def _search_classifier(
    prepared_df: DataFrame, output: str, grid: Grid, how: Preparation
) -> DataFrame:
    train_df = _prepare_pooled_rows(prepared_df, how).filter(in_split(TRAIN))
    return write_parquet(
        grid_search(train_df, PLAIN_CLASSIFIER, grid), f"{output}/search"
    )
