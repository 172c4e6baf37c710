"""Per-person feature standardization, fitted on each person's training rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    lit,
    map_from_entries,
    stddev_samp,
    struct,
)

from morrow.functions.series import person_window
from morrow.functions.templates import apply_template
from morrow.operators.splits import TRAIN, in_split

# A standard deviation this small relative to the mean is rounding noise on a constant series.
STDDEV_TOLERANCE = 1e-12

_TRAIN_WINDOW_SQL = f"(IF(split = '{TRAIN}', {{x}}, NULL)) OVER (PARTITION BY id)"
_IS_CONSTANT_SQL = "{deviation} < greatest(1, abs({mean})) * " + repr(STDDEV_TOLERANCE)
_DIVISOR_SQL = "IF(" + _IS_CONSTANT_SQL + ", 1, {deviation})"
_Z_SCORE_SQL = "({x} - {mean}) / " + _DIVISOR_SQL


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert the features of every split to z-scores. People without ``train`` rows are dropped.

    A feature with fewer than two training values becomes null; a constant one is only centred.
    """
    stat_cols = {"_has_train": bool_or(in_split(TRAIN)).over(person_window())}
    scaled_cols = {}
    for name in features:
        mean_col = f"_mean_{name}"
        stddev_col = f"_deviation_{name}"
        stat_cols[mean_col] = apply_template("avg" + _TRAIN_WINDOW_SQL, name)
        stat_cols[stddev_col] = apply_template("stddev_samp" + _TRAIN_WINDOW_SQL, name)
        scaled_cols[name] = apply_template(
            _Z_SCORE_SQL, name, mean=mean_col, deviation=stddev_col
        )
    return (
        df.withColumns(stat_cols)
        .filter("_has_train")
        .withColumns(scaled_cols)
        .select(df.columns)
    )


def scaler_statistics(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``value_count``, ``mean`` and ``deviation`` per id and feature.

    Pass the result to `apply_scaler_statistics`.
    """
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("deviation"),
        )
        for name in features
    ]
    stats_by_id = train_df.groupBy("id").agg(array(*summaries).alias("features"))
    divisor = expr(_DIVISOR_SQL.format(mean="mean", deviation="deviation"))
    return stats_by_id.select("id", inline_outer("features")).withColumn(
        "deviation", divisor
    )


def apply_scaler_statistics(
    df: DataFrame, stats_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Scale new data using stored `scaler_statistics`. People without statistics are dropped."""
    entry = struct("feature", struct("mean", "deviation"))
    stats_by_id = stats_df.groupBy("id").agg(
        map_from_entries(collect_list(entry)).alias("_scale")
    )
    stats_map = col("_scale")
    scaled_cols = {
        name: (col(name) - stats_map[name]["mean"]) / stats_map[name]["deviation"]
        for name in features
    }
    return (
        df.join(stats_by_id.hint("merge"), "id")
        .withColumns(scaled_cols)
        .select(df.columns)
    )
