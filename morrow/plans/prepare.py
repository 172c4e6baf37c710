"""Build scaled training, validation and prediction sets from a log.

The pipeline is a single lazy plan with one scan and two shuffles: the aggregation by period, and
the partitioning by person that all windows share. Variables that are discovered rather than
declared require a separate scan; see `morrow.operators.variables`.
"""

import logging
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from morrow.functions.intervals import DAY, Interval
from morrow.functions.numeric import VARIABLE_FEATURES
from morrow.functions.ordinal import CLASS_STEP, to_class
from morrow.functions.series import DECAY_RATE
from morrow.functions.templates import apply_template_to_columns
from morrow.operators import outliers, splits, variables
from morrow.operators.features import (
    feature_names,
    with_calendar_features,
    with_label,
    with_trailing_features,
)
from morrow.operators.impute import Technique, impute
from morrow.operators.resample import fill_gaps, build_wide_panel
from morrow.operators.scaling import standardize
from morrow.sources.small import from_records, read_json, write_json
from morrow.sources.tables import write_parquet
from morrow.spec import CALENDAR_FEATURES, MOOD_STUDY, PanelSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preparation:
    """Configuration for transforming a log into model input.

    Attributes:
        spec: The roles of the log's variables.
        interval: The length of a period.
        classes: Whether to bin the target into ordinal classes before deriving features and labels.
        class_step: The bin width of a class.
        technique: The imputation technique for missing periods; also accepts a name or number.
        decay_rate: How fast `Technique.DECAY` reverts to the person's mean.
        fill_labels: Whether decay and carry imputation also fill the target (synthetic labels).
        across_ids: Whether imputation may use values from the adjacent person's rows.
        sequential: Whether to prepare for the gated network: adds days since the last labeled row
            as a feature, zero-fills missing history features, and assigns a validation split.
        val_fraction: The fraction of each person's labeled days used for validation.
        outlier_limit: The maximum absolute z-score allowed in a training row.
        variable_list: The path of a list written by `discover_variables`. If set, the listed
            variables are stored in one ``variable_features`` array instead of separate columns.
    """

    spec: PanelSpec = MOOD_STUDY
    interval: Interval = DAY
    classes: bool = False
    class_step: float = CLASS_STEP
    technique: Technique = Technique.INTERPOLATE
    decay_rate: float = DECAY_RATE
    fill_labels: bool = True
    across_ids: bool = False
    sequential: bool = False
    val_fraction: float = splits.VAL_FRACTION
    outlier_limit: float = outliers.Z_SCORE_THRESHOLD
    variable_list: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "technique", Technique.parse(self.technique))
        if self.variable_list and self.across_ids and self.technique is Technique.CARRY:
            raise ValueError("only declared variables can be carried across ids")

    @property
    def features(self) -> list[str]:
        """The feature columns of the prepared sets, in order."""
        spec = self.spec
        declared_cols = [
            column for column in spec.columns.values() if column != spec.target_column
        ]
        return [
            *([VARIABLE_FEATURES] if self.variable_list else declared_cols),
            spec.lagged_column,
            *CALENDAR_FEATURES,
            *spec.trailing_columns,
            *(["days_since_last_obs"] if self.sequential else []),
        ]

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return a table mapping each ``position`` in the model input to its ``feature`` name."""
        scalar_cols = [name for name in self.features if name != VARIABLE_FEATURES]
        records = [
            {"position": position, "feature": name}
            for position, name in enumerate(scalar_cols)
        ]
        features_df = from_records(spark, records, "position int, feature string")
        if not self.variable_list:
            return features_df
        variables_df = spark.read.parquet(self.variable_list).select(
            "position", "variable"
        )
        return features_df.withColumn(
            "position", col("position") + variables_df.count()
        ).union(variables_df)

    def save(self, spark: SparkSession, model_path: str) -> None:
        """Save this config with a model so that later logs get the same preprocessing."""
        write_json(spark, asdict(self), f"{model_path}/preparation")
        if self.variable_list not in (None, f"{model_path}/variables"):
            write_parquet(
                spark.read.parquet(self.variable_list), f"{model_path}/variables"
            )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Self:
        config_dict = read_json(spark, f"{model_path}/preparation")
        config_dict["spec"] = PanelSpec.from_dict(config_dict["spec"])
        config_dict["interval"] = Interval(**config_dict["interval"])
        config_dict["variable_list"] = (
            config_dict.get("variable_list") and f"{model_path}/variables"
        )
        return cls(**config_dict)


TABULAR_VALUES = Preparation()
TABULAR_CLASSES = Preparation(classes=True)
SEQUENTIAL_VALUES = Preparation(sequential=True)
SEQUENTIAL_CLASSES = Preparation(sequential=True, classes=True)


def discover_variables(
    log: DataFrame, output_dir: str, how: Preparation
) -> Preparation:
    """Return a copy of `how` that uses every variable in the log as a feature.

    Undeclared variables are summed per period. The variable list has no size limit and is written
    to ``<output_dir>/variables`` in code point order.
    """
    write_parquet(
        variables.list_variables(log, how.spec.target), f"{output_dir}/variables"
    )
    return replace(how, variable_list=f"{output_dir}/variables")


def supervised_table(log: DataFrame, how: Preparation = TABULAR_VALUES) -> DataFrame:
    """Build a gap-free table of features and the next period's ``label`` per person and period."""
    return _with_listed_variables(
        _build_declared_features(log, how), log, how, scaled=False
    )


def build_scaled_rows(log: DataFrame, how: Preparation) -> DataFrame:
    """Build split, standardized rows with their ``extreme`` z-score, without removing outliers."""
    df = splits.assign_prediction_split(_build_declared_features(log, how))
    if how.sequential:
        zero_fill_template = f"IF(split = '{splits.PRED}', {{x}}, coalesce({{x}}, 0))"
        df = df.withColumns(
            apply_template_to_columns(zero_fill_template, feature_names(df))
        )
        df = splits.assign_sequential_split(df, how.val_fraction)
    feature_cols = feature_names(df)
    df = df.select("id", "date", "split", "label", *feature_cols)
    df = _with_listed_variables(standardize(df, feature_cols), log, how, scaled=True)
    return outliers.with_max_abs_z_score(df, how.features)


def build_prepared_sets(log: DataFrame, how: Preparation) -> DataFrame:
    """Build the model input: ``id``, ``date``, ``split``, ``label`` and standardized features."""
    return outliers.remove_outliers(build_scaled_rows(log, how), how.outlier_limit)


def store_prepared_sets(log: DataFrame, output_dir: str, how: Preparation) -> DataFrame:
    """Write the `prepared_sets` to ``<output>/sets/split=*`` and return them as stored.

    ``<output>/outlier_report`` says how many training rows were removed. It is counted while the
    sets are written, not in a second pass.
    """
    scaled_df = build_scaled_rows(log, how)
    count_exprs = outliers.outlier_counts(how.outlier_limit)
    observation = Observation()
    filtered_df = outliers.remove_outliers(
        scaled_df.observe(observation, *count_exprs), how.outlier_limit
    )
    prepared_df = write_parquet(filtered_df, f"{output_dir}/sets", "split")

    report = observation.get
    logger.info(
        "removed %(rows_removed)d of %(rows_before)d training rows as outliers", report
    )
    schema = scaled_df.agg(*count_exprs).schema
    write_parquet(
        from_records(log.sparkSession, [report], schema), f"{output_dir}/outlier_report"
    )
    return prepared_df


def correlate_variables(
    log: DataFrame, output_dir: str, how: Preparation = SEQUENTIAL_VALUES
) -> DataFrame:
    """Prepare `log` with all its variables and correlate each with the next period's target.

    Writes the ``variables``, the outputs of `store_prepared_sets`, and the ``correlations`` over
    the training rows. Returns the correlations.
    """
    how = discover_variables(log, output_dir, how)
    train_df = store_prepared_sets(log, output_dir, how).filter(
        splits.in_split(splits.TRAIN)
    )
    variables_df = log.sparkSession.read.parquet(how.variable_list)
    return write_parquet(
        variables.label_correlations(train_df, variables_df),
        f"{output_dir}/correlations",
    )


def _build_declared_features(log: DataFrame, how: Preparation) -> DataFrame:
    spec, target = how.spec, how.spec.target_column
    panel = build_wide_panel(log, spec, how.interval)
    if how.classes:
        panel = panel.withColumn(
            target, to_class(col(target), how.class_step).cast("double")
        )
    panel = fill_gaps(panel, how.interval).withColumn(spec.lagged_column, col(target))

    level_cols = [spec.lagged_column, *spec.level_columns]
    total_cols = spec.total_columns
    panel = impute(
        panel, level_cols, total_cols, how.technique, how.decay_rate, how.across_ids
    )
    if how.fill_labels and how.technique.fills_every_series:
        panel = panel.withColumn(target, col(spec.lagged_column))

    features_df = with_calendar_features(
        with_label(with_trailing_features(panel, spec), spec), spec
    )
    label = col("label").cast("int" if how.classes else "double")
    return features_df.select("id", "date", label, *Preparation(spec).features)


def _with_listed_variables(
    df: DataFrame, log: DataFrame, how: Preparation, scaled: bool
) -> DataFrame:
    if not how.variable_list:
        return df
    variables_df = log.sparkSession.read.parquet(how.variable_list)
    preprocessing = variables.VariablePreprocessing(
        how.interval, how.technique, how.decay_rate, scaled, scaled and how.sequential
    )
    return variables.with_variable_features(
        df, log, variables_df, how.spec, preprocessing
    )
