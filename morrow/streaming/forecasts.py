"""Streaming per-person forecasts from a saved network, with support for out-of-order readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from morrow.functions.series import unbounded_window
from morrow.models.gated.model import GatedModel
from morrow.operators.resample import assign_periods, period_value, sum_readings
from morrow.operators.splits import PRED, in_split
from morrow.plans.prepare import SEQUENTIAL_VALUES, Preparation, build_scaled_rows
from morrow.sources.keyed_table import KeyedTable
from morrow.sources.small import from_records
from morrow.sources.workspace import checkpoint
from morrow.streaming.runner import start

_AGGREGATE_COLUMNS = ("value_count", "value_sum")
# Unused variables only mark a period as observed, so they are all mapped to one sentinel name.
_OTHER_SENTINEL = "\0"


@dataclass(frozen=True)
class StreamingForecasts:
    """Maintains one row per person with the prediction of `model` from all their readings so far.

    A late reading can change a person's imputation, split and scaling, so each stored row holds the
    aggregates for all their periods. Each micro-batch is pre-aggregated before being merged with
    this state, and only the people in the batch are prepared and scored again.
    """

    spark: SparkSession
    output: str
    model: GatedModel
    how: Preparation = SEQUENTIAL_VALUES

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if self.how.across_ids:
            raise ValueError("filling across ids makes people depend on each other")
        empty_sums_df = self._period_sums(from_records(self.spark, [], log_df.schema))
        null_cols = {
            "history_days": lit(None).cast("bigint"),
            "predicted": lit(None).cast("int" if self.how.classes else "double"),
        }
        self._table.create(
            self._people(empty_sums_df, empty_sums_df.withColumns(null_cols))
        )
        return start(
            log_df.writeStream.foreachBatch(self._absorb), self.output, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the forecasts for people with enough labeled days to be scaled."""
        forecast_date = self.how.interval.following(col("date")).alias("forecast_date")
        forecasts_df = self._table.read().filter(isnotnull("date"))
        return forecasts_df.select(
            "id", "date", forecast_date, "history_days", "predicted"
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/table", ["id"])

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_sums_df = checkpoint(self._period_sums(batch_df))
        changed_ids_df = batch_sums_df.select("id").distinct()
        stored_sums_df = (
            self._table.read(near=changed_ids_df)
            .join(changed_ids_df, "id")
            .select("id", inline("sums"))
        )
        grouped = batch_sums_df.unionByName(stored_sums_df).groupBy(
            "id", "date", "variable"
        )
        sums_df = checkpoint(
            grouped.agg(*(F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS))
        )
        self._table.upsert(batch_id, self._people(sums_df, self._forecasts(sums_df)))

    def _period_sums(self, readings_df: DataFrame) -> DataFrame:
        variable = col("variable")
        if not self.how.variable_list:
            variable = when(variable.isin(*self.how.spec.columns), variable).otherwise(
                _OTHER_SENTINEL
            )
        periods_df = assign_periods(readings_df, self.how.interval).withColumn(
            "variable", variable
        )
        return sum_readings(periods_df).drop("row_count")

    def _forecasts(self, sums_df: DataFrame) -> DataFrame:
        """Rebuild a log with one reading per period and variable, and score it.

        This yields the same prepared features as the raw log.
        """
        time = col("date").cast("timestamp_ntz")
        value = period_value(self.how.spec)
        log_df = sums_df.select(
            "id", time.alias("time"), "variable", value.alias("value")
        )
        label_count = count("label").over(unbounded_window())
        scaled_df = build_scaled_rows(log_df, self.how).withColumn(
            "history_days", label_count
        )
        return self.model.predict(scaled_df.filter(in_split(PRED)))

    @staticmethod
    def _people(sums_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
        sums_array = collect_list(
            struct("date", "variable", *_AGGREGATE_COLUMNS)
        ).alias("sums")
        latest_df = forecasts_df.select("id", "date", "history_days", "predicted")
        return sums_df.groupBy("id").agg(sums_array).join(latest_df, "id", "left")
