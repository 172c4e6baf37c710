"""Checks to run before trusting a model: imputation error, label leakage and a naive baseline.

Each takes the daily series from `morrow.operators.resample.observed_daily_means`.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    datediff,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from morrow.functions.ordinal import CLASS_STEP, to_class
from morrow.functions.series import DECAY_RATE, decay, lerp
from morrow.operators.metrics import error_metrics
from morrow.operators.splits import TRAIN, assign_validation_split

_CONSTANT_STDDEV_THRESHOLD = 1e-9


def compute_holdout_error(
    daily_means: DataFrame, decay_rate: float = DECAY_RATE
) -> DataFrame:
    """Compute the leave-one-out imputation error on interior days, per variable and technique.

    Holding out a day changes only its own estimate, so all days are evaluated in a single pass.
    """
    value = col("value")
    previous = col("before")
    gap = col("gap")
    full_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_neighbours = _with_previous_value(daily_means).withColumns(
        {
            "after": lead(value).over(_series_window()),
            "gap_after": datediff(lead("date").over(_series_window()), "date"),
            "mean_of_others": try_divide(
                F.sum(value).over(full_window) - value, count("*").over(full_window) - 1
            ),
        }
    )
    estimates = {
        "carry": previous,
        "interpolate": lerp(previous, col("after"), gap, gap + col("gap_after")),
        "decay": decay(previous, col("mean_of_others"), gap, decay_rate),
    }
    errors = (
        with_neighbours.filter(previous.isNotNull() & isnotnull("after"))
        .withColumns(
            {technique: estimate - value for technique, estimate in estimates.items()}
        )
        .unpivot("variable", list(estimates), "technique", "error")
    )
    return errors.groupBy("variable", "technique").agg(
        count("*").alias("day_count"),
        avg(F.abs("error")).alias("mae"),
        sqrt(avg(col("error") * col("error"))).alias("rmse"),
    )


def measure_label_leakage(daily_means: DataFrame) -> DataFrame:
    """Compare the label with the previous day's observed, forward-filled or interpolated value.

    An interpolated feature that outperforms the observed one indicates label leakage.
    """
    label = col("value")
    previous = col("before")
    gap = col("gap")
    features = {
        "observed": when(gap == 1, previous),
        "carried": when(gap > 1, previous),
        "interpolated": when(gap > 1, lerp(previous, label, gap - 1, gap)),
    }
    pairs = (
        _with_previous_value(daily_means)
        .withColumns(features)
        .unpivot("value", list(features), "source", "feature")
        .filter(isnotnull("feature"))
    )
    stddevs = stddev_pop("feature"), stddev_pop(label)
    correlation = try_divide(covar_pop("feature", label), stddevs[0] * stddevs[1])
    return pairs.groupBy("source").agg(
        count("*").alias("pair_count"),
        avg(F.abs(label - col("feature"))).alias("mae"),
        when(least(*stddevs) >= _CONSTANT_STDDEV_THRESHOLD, correlation).alias(
            "correlation"
        ),
    )


def persistence_baseline(
    daily_means: DataFrame, class_step: float = CLASS_STEP
) -> DataFrame:
    """Compute error metrics per split for a forecast that repeats the previous day's value.

    ``class_accuracy`` is the fraction of forecasts that fall in the correct class.
    """
    forecasts = (
        _with_previous_value(daily_means.repartition("id"))
        .filter(col("gap") == 1)
        .withColumnsRenamed({"value": "actual", "before": "predicted"})
        .withColumn("split", lit(TRAIN))
    )
    is_correct = to_class(col("actual"), class_step) == to_class(
        col("predicted"), class_step
    )
    accuracy = avg(is_correct.cast("double"))
    return error_metrics(
        assign_validation_split(forecasts), ["split"], class_accuracy=accuracy
    )


def _with_previous_value(daily_means: DataFrame) -> DataFrame:
    """Add the previous value in the series as ``before``, and the ``gap`` to it in days."""
    return daily_means.withColumns(
        {
            "before": lag("value").over(_series_window()),
            "gap": datediff("date", lag("date").over(_series_window())),
        }
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy("id", "variable").orderBy("date")
