"""Forecast evaluation metrics for any DataFrame with ``actual`` and ``predicted`` columns.

Rows in which either is null or non-finite are excluded. `group_cols` names the columns to group by;
if it is empty, metrics are computed over the whole DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    posexplode_outer,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from morrow.functions.numeric import is_finite, ratio_or_zero
from morrow.functions.ordinal import (
    CLASS_STEP,
    SMOOTHING,
    are_valid_logits,
    soft_label_weight,
    from_class,
)
from morrow.operators.ordering import with_position
from morrow.operators.splits import TRAIN, VAL, in_split

_TIE_DECIMALS = 9


def error_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute accuracy, MAE, MSE, MAPE, MSPE, R-squared and any `extra_aggs`.

    MSPE divides the squared error by the actual, not by its square. MAPE and MSPE exclude the
    rows counted in ``zero_actuals``. R-squared is null when all actuals are equal.
    """
    actual, error = col("actual"), _residual()
    mse = avg(error * error)
    variance = var_pop(actual)
    metrics = {
        "row_count": count("*"),
        "zero_actuals": count_if(actual == 0),
        "actual_variance": variance,
        "accuracy": avg((error == 0).cast("double")),
        "mae": avg(F.abs(error)),
        "mse": mse,
        "mape": 100 * avg(F.abs(try_divide(error, actual))),
        "mspe": 100 * avg(try_divide(error * error, actual)),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, variance)),
        **extra_aggs,
    }
    grouped = _filter_finite_pairs(scored_df).groupBy(*group_cols)
    return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))


def to_target_units(scored_df: DataFrame, step: float = CLASS_STEP) -> DataFrame:
    """Convert actual and predicted classes back to target units."""
    return scored_df.withColumns(
        {c: from_class(col(c), step) for c in ("actual", "predicted")}
    )


def daily_averages(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean actual, mean prediction and MAE per date. Supports streaming."""
    by_date = _filter_finite_pairs(scored_df).groupBy(*group_cols, "date")
    return by_date.agg(
        count("*").alias("row_count"),
        avg("actual").alias("mean_actual"),
        avg("predicted").alias("mean_predicted"),
        avg(F.abs(_residual())).alias("mae"),
    )


def daily_average_error(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the RMSE and mean error of the daily averages, weighting all dates equally."""
    error = col("mean_actual") - col("mean_predicted")
    grouped = daily_averages(scored_df, group_cols).groupBy(*group_cols)
    return grouped.agg(
        count("*").alias("date_count"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(error).alias("mean_error"),
    )


def predicted_vs_actual(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    bin_width: float = CLASS_STEP,
    max_bin: int = 20,
) -> DataFrame:
    """Build a 2D histogram of predicted vs. actual values, with the identity line's endpoints.

    Out-of-range values are clipped to the first or last bin.
    """

    def to_bin(name: str) -> Column:
        bin_index = greatest(lit(0), least(col(name) / bin_width, lit(max_bin)))
        return bin_index.cast("int").alias(f"{name}_bin")

    by_bin = _filter_finite_pairs(scored_df).groupBy(
        *group_cols, to_bin("actual"), to_bin("predicted")
    )
    bin_counts = by_bin.agg(
        count("*").alias("row_count"),
        F.min("actual").alias("line_min"),
        F.max("actual").alias("line_max"),
    )
    group_window = Window.partitionBy(*group_cols)
    return bin_counts.withColumns(
        {
            "line_min": F.min("line_min").over(group_window),
            "line_max": F.max("line_max").over(group_window),
        }
    )


def build_fit_chart(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    bin_width: float = CLASS_STEP,
    max_bin: int = 20,
) -> DataFrame:
    """Extend `predicted_vs_actual` with empty predicted bins and ``actual_rows`` per actual bin."""
    actual_bins = predicted_vs_actual(
        scored_df, group_cols, bin_width, max_bin
    ).groupBy(*group_cols, "actual_bin", "line_min", "line_max")
    actual_bins = actual_bins.agg(
        map_from_entries(collect_list(struct("predicted_bin", "row_count"))).alias(
            "counts"
        ),
        F.sum("row_count").alias("actual_rows"),
    )
    grid_df = actual_bins.withColumn(
        "predicted_bin", explode(sequence(lit(0), lit(max_bin)))
    )
    row_count = zeroifnull(try_element_at("counts", "predicted_bin")).alias("row_count")
    return grid_df.select(
        *group_cols,
        "actual_bin",
        "predicted_bin",
        row_count,
        "actual_rows",
        "line_min",
        "line_max",
    )


def rank_models(scored_df: DataFrame) -> DataFrame:
    """Rank each ``model`` by validation MSE as ``place``, breaking near-ties by model name."""
    squared_error = _residual() * _residual()
    by_model = _filter_finite_pairs(scored_df).groupBy("model")
    losses_df = by_model.agg(
        count_if(in_split(VAL)).alias("val_rows"),
        avg(when(in_split(VAL), squared_error)).alias("val_loss"),
        avg(when(in_split(TRAIN), squared_error)).alias("train_loss"),
    ).filter(col("val_rows") > 0)
    rounded_df = losses_df.withColumn("_loss", F.round("val_loss", _TIE_DECIMALS))
    ranked_df = with_position(rounded_df, ["_loss", "model"])
    return ranked_df.select(
        *losses_df.columns, (col("position") + 1).cast("int").alias("place")
    )


def class_scores(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each actual or predicted ``label``."""
    confusion_df = (
        _filter_finite_pairs(scored_df)
        .groupBy(*group_cols, "actual", "predicted")
        .count()
    )
    labels = explode(array_distinct(array("actual", "predicted")))
    is_actual, is_predicted = (
        col(name) == col("label") for name in ("actual", "predicted")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    by_label = confusion_df.withColumn("label", labels).groupBy(*group_cols, "label")
    class_counts = by_label.agg(
        count_where(is_actual).alias("support"),
        count_where(is_predicted).alias("predicted_rows"),
        count_where(is_actual & is_predicted).alias("hits"),
    )
    return class_counts.withColumns(
        {
            "precision": ratio_or_zero("hits", "predicted_rows"),
            "recall": ratio_or_zero("hits", "support"),
            "f1": ratio_or_zero(
                2 * col("hits"), col("support") + col("predicted_rows")
            ),
        }
    )


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `class_scores` with their macro and weighted averages, distinguished by ``kind``."""
    kind = col("kind")
    weight = when(kind == "weighted", col("support")).otherwise(1)
    means = [
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
        for name in ("precision", "recall", "f1")
    ]
    return (
        class_scores(scored_df, group_cols)
        .withColumn("kind", explode(lit(["class", "macro", "weighted"])))
        .groupBy(
            *group_cols, "kind", when(kind == "class", col("label")).alias("label")
        )
        .agg(*means, F.sum("support").alias("support"))
    )


def mean_ordinal_loss(
    logits_df: DataFrame, group_cols: Sequence[str] = (), alpha: float = SMOOTHING
) -> DataFrame:
    """Compute the mean Kullback-Leibler divergence of ``softmax(logits)`` from the soft ``label``.

    Rows with a null label or invalid logits are excluded. The loss is linear in the
    log-probabilities, so these are averaged per label first and each soft label is computed once.
    """
    label = col("label")
    class_index = col("class")
    label_count = col("rows")
    valid_df = logits_df.filter(label.isNotNull() & are_valid_logits(col("logits")))
    by_label_and_class = _log_probabilities(valid_df).groupBy(
        *group_cols, "label", "classes", "class"
    )
    mean_log_probs = by_label_and_class.agg(
        count("*").alias("rows"), avg("log_p").alias("log_p")
    )

    weight = soft_label_weight(class_index, label, col("classes"), alpha)
    target_prob = col("share")
    total_weight = F.sum(weight).over(
        Window.partitionBy(*group_cols, "label", "classes")
    )
    kl_term = when(target_prob > 0, target_prob * (log(target_prob) - col("log_p")))
    row_count = F.sum(when(class_index == 0, label_count))
    loss = greatest(F.sum(label_count * kl_term), lit(0.0)) / row_count
    grouped = mean_log_probs.withColumn("share", weight / total_weight).groupBy(
        *group_cols
    )
    return grouped.agg(row_count.alias("row_count"), loss.alias("loss"))


def _log_probabilities(logits_df: DataFrame) -> DataFrame:
    """Return a row per ``class`` with its ``log_p``. Subtracting the max logit avoids overflow."""
    max_logit = col("top")
    sum_exp = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return (
        logits_df.withColumn("top", array_max("logits").cast("double"))
        .withColumns({"classes": size("logits"), "log_total": log(sum_exp)})
        .select("*", posexplode_outer("logits").alias("class", "logit"))
        .withColumn("log_p", col("logit") - max_logit - col("log_total"))
    )


def _filter_finite_pairs(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(is_finite("actual") & is_finite("predicted"))


def _residual() -> Column:
    return col("actual").cast("double") - col("predicted")
