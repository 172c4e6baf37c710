"""Data profiling for a raw log: counts, missing values, ranges and chart data.

Unless a function says otherwise, no row is skipped, a null id or variable forms its own group,
and non-finite values count as null.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from morrow.functions.intervals import DAY, Interval
from morrow.functions.numeric import finite_or_null, is_finite
from morrow.operators.joins import LookupTable
from morrow.operators.resample import assign_periods, period_value, sum_readings
from morrow.sources.workspace import checkpoint
from morrow.spec import PanelSpec

KEY_COLUMNS = ("id", "time", "variable")
HISTOGRAM_BINS = 20


def column_profile(log: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column; null counts as one distinct value."""

    def profile_column(name: str, values: Column, distinct_count: Column) -> DataFrame:
        row_count = col("count")
        frequencies = log.groupBy(values.alias("entry")).count()
        return frequencies.agg(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(row_count)).alias("row_count"),
            zeroifnull(F.sum(when(isnull("entry"), row_count))).alias("null_count"),
            distinct_count.alias("distinct_count"),
        )

    key_profiles = [profile_column(name, col(name), count("*")) for name in KEY_COLUMNS]
    value_profile = profile_column("value", when(is_finite("value"), True), lit(None))
    return reduce(DataFrame.unionByName, [*key_profiles, value_profile])


def person_summary(log: DataFrame) -> DataFrame:
    """Compute the row count, date range and number of observed days per id."""
    daily_counts = log.groupBy("id", col("time").cast("date").alias("date")).count()
    return daily_counts.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (datediff(F.max("date"), F.min("date")) + 1).alias("span_days"),
        count("date").alias("observed_days"),
    )


def variable_summary(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute row and null counts, mean, range and `extra_aggs` per variable. Supports streaming."""
    value = _finite_value()
    return log.groupBy("variable").agg(
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        avg(value).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *extra_aggs,
    )


def pair_counts(log: DataFrame) -> DataFrame:
    """Count missing values and rows per id and variable."""
    return log.groupBy("id", "variable").agg(
        count_if(_finite_value().isNull()).alias("null_count"),
        count("*").alias("row_count"),
    )


def filter_groups_with_nulls(counts_df: DataFrame) -> DataFrame:
    """Filter the output of `variable_summary` or `pair_counts` to groups with missing values."""
    return counts_df.filter(col("null_count") > 0)


def coverage_matrix(log: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count rows per id and declared variable, with undeclared variables in ``other_rows``.

    Combinations with no rows are null.
    """
    variable = col("variable")
    is_other = variable.isNull() | ~variable.isin(*spec.columns)
    return log.groupBy("id").agg(
        *(
            F.sum(when(variable == name, 1)).alias(column)
            for name, column in spec.columns.items()
        ),
        F.sum(when(is_other, 1)).alias("other_rows"),
    )


def find_missing_variables(log: DataFrame, spec: PanelSpec) -> list[str]:
    """List variables required by the spec's label and trailing features but absent from the log."""
    present_df = log.filter(col("variable").isin(spec.required)).agg(
        collect_set("variable")
    )
    return sorted(set(spec.required) - set(present_df.first()[0]))


def select_valid_values(log: DataFrame) -> DataFrame:
    """Select the variable and value of every reading that has both, regardless of id or time."""
    return log.filter(isnotnull("variable") & is_finite("value")).select(
        "variable", "value"
    )


def value_histograms(log: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over each variable's range, including empty bins.

    The last bin includes the maximum. A constant variable uses a range of width 1 around its value.
    """
    valid_df = select_valid_values(log)
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = valid_df.groupBy("variable").agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    low = col("low")
    span = col("high") - col("low")
    bin_index = col("bin")
    position = least(
        try_divide(num_bins * (col("value") - low), span), lit(num_bins - 1)
    )
    bin_counts = (
        LookupTable(ranges_df, ["variable"])
        .join(valid_df)
        .groupBy("variable", "low", "high", position.cast("int").alias("bin"))
        .count()
        .groupBy("variable", "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    ).select(
        "variable",
        "bin",
        (low + bin_index * span / num_bins).alias("lower_edge"),
        (low + (bin_index + 1) * span / num_bins).alias("upper_edge"),
        coalesce(try_element_at("counts", bin_index), lit(0)).alias("row_count"),
    )


def cross_person_trend(
    log: DataFrame, spec: PanelSpec, interval: Interval = DAY
) -> DataFrame:
    """Average each variable across people per period, weighting each person equally."""
    return _aggregate_trend(assign_periods(log, interval), spec)


def trends_by_interval(
    log: DataFrame, spec: PanelSpec, intervals: Sequence[str]
) -> DataFrame:
    """Compute `cross_person_trend` for each ``grain`` in `intervals` (e.g. ``6h``) in one scan."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            Interval.parse(grain)
            .floor(col("time"))
            .cast("timestamp_ntz")
            .alias("date"),
        )
        for grain in dict.fromkeys(intervals)
    ]
    exploded_periods = inline_outer(array(periods))
    readings = assign_periods(log).select("id", "variable", "value", exploded_periods)
    return _aggregate_trend(readings, spec, "grain").withColumnRenamed(
        "date", "bucket_start"
    )


def build_log_report(log: DataFrame) -> DataFrame:
    """Combine the log's counts and ranges into one table of measure, id, subject and result."""
    column_stats = column_profile(log).withColumnRenamed("column_name", "subject")
    variable_stats = variable_summary(log).withColumnRenamed("variable", "subject")
    pair_stats = checkpoint(pair_counts(log).withColumnRenamed("variable", "subject"))
    total_rows = coalesce(F.sum("row_count"), lit(0)).alias("row_count")
    sections = [
        _unpivot_measures(pair_stats.agg(total_rows), [], observations="row_count"),
        _unpivot_measures(
            pair_stats.groupBy("id").agg(total_rows), ["id"], rows_per_id="row_count"
        ),
        _unpivot_measures(
            column_stats, ["subject"], distinct="distinct_count", nulls="null_count"
        ).dropna(),
        _unpivot_measures(
            variable_stats,
            ["subject"],
            rows_per_variable="row_count",
            null_values="null_count",
            mean="mean_value",
            min="min_value",
            max="max_value",
        ),
        _unpivot_measures(
            pair_stats,
            ["id", "subject"],
            rows_per_pair="row_count",
            null_values_per_pair="null_count",
        ),
    ]
    report = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sections
    )
    has_no_nulls = col("measure").startswith("null_values") & (col("result") == 0)
    return report.filter(~has_no_nulls).select("measure", "id", "subject", "result")


def _aggregate_trend(
    readings: DataFrame, spec: PanelSpec, *group_cols: str
) -> DataFrame:
    period_values = sum_readings(readings, *group_cols).withColumn(
        "value", period_value(spec)
    )
    return (
        period_values.filter(isnotnull("value"))
        .groupBy(*group_cols, "date", "variable")
        .agg(count("*").alias("id_count"), avg("value").alias("mean_value"))
    )


def _unpivot_measures(df: DataFrame, key_cols: list[str], **measures: str) -> DataFrame:
    value_cols = [
        col(column).cast("double").alias(name) for name, column in measures.items()
    ]
    return df.select(*key_cols, *value_cols).unpivot(
        key_cols, list(measures), "measure", "result"
    )


def _finite_value() -> Column:
    return finite_or_null(col("value"))
