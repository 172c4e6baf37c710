"""Reconcile stored forecasts with the actuals reported later."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from morrow.functions.ordinal import from_class
from morrow.operators.metrics import error_metrics
from morrow.operators.resample import resample_long
from morrow.plans.prepare import SEQUENTIAL_VALUES, Preparation
from morrow.sources.tables import write_parquet


def reconcile_forecast(
    forecast: DataFrame,
    log: DataFrame,
    output_dir: str,
    config: Preparation = SEQUENTIAL_VALUES,
) -> DataFrame:
    """Join a stored `forecast` to the actuals in `log`; write and return the ``outcomes``.

    ``actual`` is the mean of the person's ``rating_count`` finite ratings in the forecast period,
    and ``error`` is actual minus predicted, in target units. Both are null if there are no ratings,
    with no fallback to another period. Outcomes are recomputed from the log on every run, so a
    correction can change one or reset it to null. ``summary`` holds counts and error metrics.
    """
    ratings = resample_long(
        log.filter(col("variable") == config.spec.target), config.interval
    )
    ratings = ratings.withColumnRenamed("date", "forecast_date")
    predicted = col("predicted")
    actual = col("value_mean")
    if config.classes:
        predicted = from_class(predicted, config.class_step)
    outcomes = forecast.join(ratings, ["id", "forecast_date"], "left").select(
        "id",
        "forecast_date",
        predicted.alias("predicted"),
        zeroifnull("value_count").alias("rating_count"),
        actual.alias("actual"),
        (actual - predicted).alias("error"),
    )
    outcomes = write_parquet(outcomes, f"{output_dir}/outcomes")
    summary = error_metrics(outcomes).select(
        lit(outcomes.count()).cast("bigint").alias("forecast_count"),
        col("row_count").alias("outcome_count"),
        *("mae", "mse", "r2"),
    )
    write_parquet(summary, f"{output_dir}/summary")
    return outcomes
