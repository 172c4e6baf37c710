"""Detection and removal of outlier days using per-person z-scores."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    greatest,
    lit,
    nanvl,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from morrow.functions.numeric import with_pushdown_barrier, feature_vector
from morrow.operators.resample import resample_long
from morrow.operators.scaling import STDDEV_TOLERANCE
from morrow.operators.splits import TRAIN, in_split
from morrow.spec import PanelSpec

Z_SCORE_THRESHOLD = 6.0


def with_max_abs_z_score(scaled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``extreme``, the row's largest absolute z-score; null if any feature is missing."""
    # Spark orders NaN above all other numbers, so it works as a sentinel for a missing feature.
    abs_z_scores = feature_vector(features, each="nvl(abs({x}), double('NaN'))")
    max_abs_z = nanvl(greatest(lit(0.0), array_max(abs_z_scores)), lit(None))
    return scaled_df.withColumn("extreme", with_pushdown_barrier(max_abs_z))


def remove_outliers(df: DataFrame, threshold: float = Z_SCORE_THRESHOLD) -> DataFrame:
    """Drop ``train`` rows whose `with_max_abs_z_score` result is null or exceeds `threshold`."""
    return df.filter(~in_split(TRAIN) | (col("extreme") <= threshold)).drop("extreme")


def outlier_counts(threshold: float = Z_SCORE_THRESHOLD) -> list[Column]:
    """Return aggregates that count the rows `remove_outliers` drops, by reason.

    Apply them to the output of `with_max_abs_z_score`.
    """
    is_train = in_split(TRAIN)
    max_abs_z = col("extreme")
    train_count = count_if(is_train)
    null_count = count_if(is_train & max_abs_z.isNull())
    outlier_count = count_if(is_train & (max_abs_z > threshold))
    return [
        train_count.alias("rows_before"),
        null_count.alias("rows_with_null"),
        outlier_count.alias("rows_beyond_limit"),
        (null_count + outlier_count).alias("rows_removed"),
        try_divide(null_count + outlier_count, train_count).alias("share_removed"),
    ]


def trim_outliers_iteratively(
    log: DataFrame, spec: PanelSpec, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Iteratively trim each person's outlier usage days, since one outlier can mask others.

    The features are the daily sums of every variable that is not averaged. Returns each observed
    id and date with ``removed_in_round``, which is null for retained days.

    People are independent and need different numbers of passes, so each is trimmed to convergence
    in one UDF call. The log is pre-aggregated, so each group holds daily totals, not raw readings.
    """
    is_usage = ~col("variable").isin(*spec.averaged)
    # Averaged variables only mark a day as observed, so collapse them into one constant feature.
    usage_df = log.withColumns(
        {
            "value": when(is_usage, col("value")),
            "variable": when(is_usage, col("variable")).when(~is_usage, spec.target),
        }
    )
    daily_totals = resample_long(usage_df).select("id", "date", "variable", "value_sum")

    def trim_group(group: pa.Table) -> pa.Table:
        dates = group["date"].combine_chunks().dictionary_encode()
        features = group["variable"].combine_chunks().dictionary_encode()
        removal_passes = _compute_removal_passes(
            dates.indices.to_numpy(),
            features.indices.to_numpy(),
            group["value_sum"].to_numpy(),
            threshold,
        )
        return pa.table(
            {
                "id": group["id"][: len(removal_passes)],
                "date": dates.dictionary,
                "removed_in_round": pa.array(removal_passes, mask=removal_passes == 0),
            }
        )

    schema = StructType(daily_totals.schema.fields[:2]).add(
        "removed_in_round", "integer"
    )
    return daily_totals.groupBy("id").applyInArrow(trim_group, schema)


def _compute_removal_passes(
    day_idx: np.ndarray, feature_idx: np.ndarray, values: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the pass in which each day is removed, or 0 if it is retained.

    The inputs form a sparse day-by-feature matrix in coordinate (COO) format; absent entries are 0.
    """
    removal_passes = np.zeros(day_idx.max() + 1, np.int32)
    for current_pass in count(1):
        is_retained = removal_passes == 0
        num_days = is_retained.sum()
        if num_days < 2:
            break
        entry_mask = is_retained[day_idx]
        day_idx = day_idx[entry_mask]
        feature_idx = feature_idx[entry_mask]
        values = values[entry_mask]

        mean = np.bincount(feature_idx, values) / num_days
        abs_deviation = np.abs(values - mean[feature_idx])
        sum_squares = (
            np.bincount(feature_idx, abs_deviation**2)
            + (num_days - np.bincount(feature_idx)) * mean**2
        )
        stddev = np.sqrt(sum_squares / (num_days - 1))
        is_constant = stddev < STDDEV_TOLERANCE * np.maximum(1, np.abs(mean))
        cutoff = np.where(is_constant, np.inf, threshold * stddev)

        # If 0 is an outlier for a feature, so is every day with no entry for that feature.
        zero_is_outlier = np.abs(mean) > cutoff
        has_implicit_outlier = (
            np.bincount(day_idx, zero_is_outlier[feature_idx], len(is_retained))
            < zero_is_outlier.sum()
        )
        has_explicit_outlier = (
            np.bincount(day_idx, abs_deviation > cutoff[feature_idx], len(is_retained))
            > 0
        )
        is_outlier = is_retained & (has_implicit_outlier | has_explicit_outlier)
        if not is_outlier.any():
            break
        removal_passes[is_outlier] = current_pass
    return removal_passes
