"""Approximate profiling that scans the log once and shuffles only fixed-size sketches.

Sketches are merged in two stages, so no single task receives a sketch from every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    floor,
    inline,
    inline_outer,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from morrow.operators.profile import KEY_COLUMNS, select_valid_values
from morrow.operators.resample import assign_periods

DEFAULT_PERCENTILES = (1, 25, 50, 75, 99)
DISTINCT_ERROR = 0.013
RANK_ERROR = 0.0002
_FAN_IN = 512


def approx_column_profile(log: DataFrame, error: float = DISTINCT_ERROR) -> DataFrame:
    """Estimate distinct counts of ids, times and variables, within a relative standard `error`.

    Null counts as one value. Theta sketches retain the smallest hashes, so duplicates and row order
    do not affect the estimate, and small counts are exact.
    """
    lg_nom_entries = math.ceil(math.log2(2 / error**2))

    def profile_column(name: str) -> Column:
        sketch = theta_union_agg(name, lg_nom_entries)
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("rows")).alias("row_count"),
            theta_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    partial_sketches = log.groupBy(_partition_group()).agg(
        count("*").alias("rows"),
        *(
            theta_sketch_agg(xxhash64(name), lg_nom_entries).alias(name)
            for name in KEY_COLUMNS
        ),
    )
    profiles = array(*map(profile_column, KEY_COLUMNS))
    return partial_sketches.agg(profiles.alias("columns")).select(
        inline_outer("columns")
    )


def approx_value_quantiles(
    log: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate `percentiles` per variable using KLL sketches.

    Each estimate is an observed value with a normalized rank error of about `error`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch_size = math.ceil(2 / error)
    sketch = kll_sketch_agg_double("value", sketch_size).alias("sketch")
    partial_sketches = (
        select_valid_values(log).groupBy("variable", _partition_group()).agg(sketch)
    )
    merged_sketches = partial_sketches.groupBy("variable").agg(
        kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    variable_stats = merged_sketches.select(
        "variable",
        kll_sketch_get_n_double("sketch").alias("value_count"),
        kll_sketch_get_quantile_double("sketch", lit(probabilities)).alias("quantile"),
        lit(list(percentiles)).alias("percent"),
    )
    pairs = inline(arrays_zip("percent", "quantile"))
    quantiles_df = variable_stats.select("variable", "value_count", pairs)
    return quantiles_df.select("variable", "percent", "value_count", "quantile")


def approx_daily_coverage(log: DataFrame, error: float = DISTINCT_ERROR) -> DataFrame:
    """Count valid values and estimate the distinct ids reporting them, per date and variable."""
    lg_nom_entries = math.ceil(math.log2(1 / error**2))
    valid_df = assign_periods(log).filter(isnotnull("value"))
    partial_sketches = valid_df.groupBy("date", "variable", _partition_group()).agg(
        count("*").alias("values"),
        theta_sketch_agg(xxhash64("id"), lg_nom_entries).alias("ids"),
    )
    return partial_sketches.groupBy("date", "variable").agg(
        F.sum("values").alias("value_count"),
        theta_sketch_estimate(theta_union_agg("ids", lg_nom_entries)).alias(
            "id_estimate"
        ),
    )


def _partition_group() -> Column:
    return floor(spark_partition_id() / _FAN_IN).alias("part")
