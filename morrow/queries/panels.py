"""Queries that resample the observation log into daily, hourly and weekly panels."""

from pyspark.sql import DataFrame, SparkSession

from morrow.functions.intervals import WEEK, Interval
from morrow.operators import resample
from morrow.operators.ordering import with_position
from morrow.operators.splits import split_latest_and_history
from morrow.sources.tables import read_observations, write_parquet
from morrow.sources.workspace import checkpoint, new_result_path
from morrow.spec import MOOD_STUDY


def resample_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sum and mean per person, day and variable."""
    return resample.resample_long(read_observations(spark, data_dir))


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person and observed day, with a column per study variable."""
    return resample.build_wide_panel(read_observations(spark, data_dir), MOOD_STUDY)


def daily_panel_all_variables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily value arrays for all variables; write their order to ``<output>/variables``."""
    panel_df, variables_df = resample.build_array_panel(
        read_observations(spark, data_dir), MOOD_STUDY
    )
    write_parquet(
        variables_df, f"{output or new_result_path(spark, 'panel')}/variables"
    )
    return panel_df.withColumnRenamed("values", "daily_values")


def hourly_panel(spark: SparkSession, data_dir: str, interval: str = "1h") -> DataFrame:
    """Return one row per person and observed hour (or other `interval`) for intraday analysis."""
    panel_df = resample.build_wide_panel(
        read_observations(spark, data_dir), MOOD_STUDY, Interval.parse(interval)
    )
    return panel_df.withColumnRenamed("date", "bucket_start")


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense panel by person and week (starting Monday) for long-term trends."""
    panel_df = resample.build_dense_panel(
        read_observations(spark, data_dir), MOOD_STUDY, WEEK
    )
    return panel_df.withColumnRenamed("date", "week_start").drop("step", "is_added")


def fill_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily panel with null-valued rows added for each person's missing dates."""
    return resample.build_dense_panel(
        read_observations(spark, data_dir), MOOD_STUDY
    ).drop("step")


def latest_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each person's latest row for forecasting; write the rest to ``<output>/history``."""
    latest_df, history_df = split_latest_and_history(
        checkpoint(daily_panel(spark, data_dir))
    )
    write_parquet(history_df, f"{output or new_result_path(spark, 'panel')}/history")
    return latest_df.select("id", "date", "history_days", *MOOD_STUDY.columns.values())


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's training history: all observed days except the latest."""
    _, history_df = split_latest_and_history(daily_panel(spark, data_dir))
    return history_df


def sorted_panel_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily panel so rows are sorted by id and date when read in filename order."""
    panel_df = daily_panel(spark, data_dir)
    sorted_df = with_position(panel_df, ["id", "date"]).select(
        "position", *panel_df.columns
    )
    return write_parquet(sorted_df, output or new_result_path(spark, "sorted-panel"))
