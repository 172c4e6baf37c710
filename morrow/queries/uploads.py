"""Queries that apply late uploads to the study's stored tables.

Refreshes are incremental: rerunning with the same `output` applies only the batches that arrived
since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from morrow.operators.features import feature_names
from morrow.operators.scaling import apply_scaler_statistics
from morrow.operators.splits import split_latest_and_history
from morrow.operators.uploads import apply_uploads
from morrow.plans.prepare import supervised_table
from morrow.plans.refresh import refresh_daily_values, refresh_features, refresh_log
from morrow.queries.preparation import scaler_statistics
from morrow.sources.tables import read_observations, read_table
from morrow.sources.workspace import new_result_path


def merge_late_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections and late readings into the stored log, one batch at a time."""
    log_df = read_observations(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "late_uploads")
    return refresh_log(log_df, uploads_df, output or new_result_path(spark, "log"))


def daily_values_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored daily values, rewriting only the days affected by each batch."""
    log_df = read_observations(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "late_uploads")
    return refresh_daily_values(
        log_df, uploads_df, output or new_result_path(spark, "daily-values")
    )


def supervised_features_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored feature table, recomputing only the people affected by the uploads."""
    log_df = read_observations(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "late_uploads")
    return refresh_features(
        log_df, uploads_df, output or new_result_path(spark, "features")
    )


def rescale_with_saved_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the uploads and scale each known person's latest day with the pre-upload statistics.

    Unlike refitting the scaler on the updated log, this preserves the scale a model was trained on.
    """
    log_df = read_observations(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "late_uploads")
    features_df = supervised_table(apply_uploads(log_df, uploads_df)).drop("label")
    latest_df, _ = split_latest_and_history(features_df)
    stats_df = scaler_statistics(spark, data_dir, output)
    return apply_scaler_statistics(
        latest_df.select(features_df.columns), stats_df, feature_names(features_df)
    )
