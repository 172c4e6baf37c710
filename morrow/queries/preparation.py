"""Queries that build supervised feature tables and model-ready datasets for the study.

Queries that save their result write under `output`, which defaults to a `new_result_path`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from morrow.operators import features, outliers, scaling, splits
from morrow.operators.impute import Technique
from morrow.plans import prepare
from morrow.plans.prepare import Preparation, store_prepared_sets, supervised_table
from morrow.sources.tables import as_log, read_observations, read_table, write_parquet
from morrow.sources.workspace import checkpoint, new_result_path
from morrow.spec import MOOD_STUDY, PRODUCT_EVENTS, PanelSpec


def supervised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily panel of interpolated features, labeled with next-day mood."""
    return supervised_table(read_observations(spark, data_dir))


def supervised_features_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `supervised_features`, imputing missing days by decay toward the person's mean."""
    return supervised_table(
        read_observations(spark, data_dir), Preparation(technique=Technique.DECAY)
    )


def supervised_features_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `supervised_features`, imputing missing days by forward fill, then backward fill."""
    return supervised_table(
        read_observations(spark, data_dir), Preparation(technique=Technique.CARRY)
    )


def supervised_features_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time `supervised_features` to avoid look-ahead bias in backtests."""
    return supervised_table(
        read_observations(spark, data_dir), Preparation(technique=Technique.CAUSAL)
    )


def supervised_features_across_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `supervised_features`, filling leading gaps from the previous person in id order."""
    return supervised_table(
        read_observations(spark, data_dir), Preparation(across_ids=True)
    )


def supervised_features_carry_across_ids(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build `supervised_features_carry`, filling across person boundaries in id order."""
    config = Preparation(technique=Technique.CARRY, across_ids=True)
    return supervised_table(read_observations(spark, data_dir), config)


def events_supervised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user features from product events, labeled with next-day mean purchase value."""
    log_df = as_log(
        read_table(spark, data_dir, "events"), "user_id", "ts", "event_type", "value"
    )
    return supervised_table(log_df, Preparation(PRODUCT_EVENTS)).withColumnRenamed(
        "id", "user_id"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person's days and labels to training, validation and prediction splits."""
    labeled_df = supervised_table(
        read_observations(spark, data_dir), Preparation(PanelSpec(MOOD_STUDY.target))
    )
    split_df = splits.assign_prediction_split(labeled_df).select(
        "id", "date", "split", "label"
    )
    return splits.assign_sequential_split(split_df)


def prepare_tabular_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write training and prediction sets for the random forest regressors."""
    return _store_sets(spark, data_dir, output, prepare.TABULAR_VALUES)


def prepare_tabular_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write training and prediction sets for the random forest classifiers."""
    return _store_sets(spark, data_dir, output, prepare.TABULAR_CLASSES)


def prepare_sequential_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write training, validation and prediction sets for the gated regressor."""
    return _store_sets(spark, data_dir, output, prepare.SEQUENTIAL_VALUES)


def prepare_sequential_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write training, validation and prediction sets for the gated classifier."""
    return _store_sets(spark, data_dir, output, prepare.SEQUENTIAL_CLASSES)


def prepare_all_variables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `prepare_sequential_values` sets with a feature for every variable in the log."""
    log_df = read_observations(spark, data_dir)
    output = output or new_result_path(spark, "sets")
    config = prepare.discover_variables(log_df, output, prepare.SEQUENTIAL_VALUES)
    return store_prepared_sets(log_df, output, config)


def scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mean and standard deviation per person and feature for scaling new data."""
    train_df = supervised_features(spark, data_dir).filter(isnotnull("label"))
    stats_df = scaling.scaler_statistics(train_df, features.feature_names(train_df))
    return write_parquet(stats_df, output or new_result_path(spark, "scaler"))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows that `prepare_tabular_values` drops for nulls or outliers."""
    scaled_df = prepare.build_scaled_rows(
        read_observations(spark, data_dir), prepare.TABULAR_VALUES
    )
    return scaled_df.agg(*outliers.outlier_counts())


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier removal iteration, if any, that drops each observed day."""
    return outliers.trim_outliers_iteratively(
        read_observations(spark, data_dir), MOOD_STUDY
    )


def assemble_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gated classifier's feature vectors, id indexes and labels for external training."""
    prepared_df = prepare.build_prepared_sets(
        read_observations(spark, data_dir), prepare.SEQUENTIAL_CLASSES
    )
    return features.build_model_inputs(checkpoint(prepared_df))


def _store_sets(
    spark: SparkSession, data_dir: str, output: str | None, config: Preparation
) -> DataFrame:
    output = output or new_result_path(spark, "sets")
    return store_prepared_sets(read_observations(spark, data_dir), output, config)
