"""Data profiling queries for the observation log and its CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from morrow.operators import profile, resample, sketches
from morrow.sources.csv_export import judge_lines, rejected_lines, verdict_counts
from morrow.sources.tables import read_observations, read_table
from morrow.spec import MOOD_STUDY


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's row count and exact null and distinct counts per column."""
    return profile.column_profile(read_observations(spark, data_dir))


def person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observation counts and date coverage per person."""
    return profile.person_summary(read_observations(spark, data_dir))


def variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count, mean and range of each variable."""
    return profile.variable_summary(read_observations(spark, data_dir))


def variables_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and row counts for the variables that have null values."""
    null_summary_df = profile.filter_groups_with_nulls(
        variable_summary(spark, data_dir)
    )
    return null_summary_df.select("variable", "null_count", "row_count")


def null_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (person, variable) pairs that have null values."""
    return profile.filter_groups_with_nulls(
        profile.pair_counts(read_observations(spark, data_dir))
    )


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per person and variable; empty cells indicate a missing sensor or no ratings."""
    return profile.coverage_matrix(read_observations(spark, data_dir), MOOD_STUDY)


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each variable."""
    return profile.value_histograms(read_observations(spark, data_dir))


def cross_person_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's daily mean, weighting every person equally."""
    return profile.cross_person_trend(read_observations(spark, data_dir), MOOD_STUDY)


def trends_by_interval(
    spark: SparkSession, data_dir: str, intervals: Sequence[str] = ("6h", "1w", "1mo")
) -> DataFrame:
    """Compute cross-person trends at the given `intervals`, from intraday to seasonal."""
    return profile.trends_by_interval(
        read_observations(spark, data_dir), MOOD_STUDY, intervals
    )


def mood_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw mood readings for every person."""
    return resample.select_series(
        read_observations(spark, data_dir), [MOOD_STUDY.target]
    ).drop("variable")


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected lines per exported file, with rejections broken down by reason."""
    return verdict_counts(judge_lines(read_table(spark, data_dir, "export_lines")))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with their source file and reason so they can be corrected."""
    return rejected_lines(judge_lines(read_table(spark, data_dir, "export_lines")))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids, timestamps and variables without shuffling the values."""
    return sketches.approx_column_profile(read_observations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's quartiles and 1st and 99th percentiles.

    Quantiles describe long-tailed durations better than histogram bins do.
    """
    return sketches.approx_value_quantiles(read_observations(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct person counts per variable and day; dips indicate outages or attrition."""
    return sketches.approx_daily_coverage(read_observations(spark, data_dir))
