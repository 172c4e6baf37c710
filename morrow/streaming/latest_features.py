"""Maintain the latest features per participant from a stream of out-of-order readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from morrow.functions.series import person_window
from morrow.operators.features import FIRST_TIMEPOINT
from morrow.operators.resample import assign_periods
from morrow.sources.keyed_table import KeyedTable
from morrow.sources.small import from_records
from morrow.sources.workspace import checkpoint
from morrow.spec import MOOD_STUDY, PanelSpec, TrailingFeature
from morrow.streaming.runner import start


@dataclass(frozen=True)
class LatestFeatures:
    """Maintain one row per participant: the latest timepoint, lagged target and trailing totals.

    Each row stores daily sums for only the days the features depend on: the participant's first
    day, the latest day with a target, and the days in the trailing window. Late data cannot make a
    pruned day relevant again, so state is limited to a few days per participant and needs no
    watermark. Each micro-batch is pre-aggregated by day before it is merged with the state, which
    a grouped state function could not do for a hot key.
    """

    spark: SparkSession
    output: str
    spec: PanelSpec = MOOD_STUDY

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        empty_df = from_records(self.spark, [], log_df.schema)
        self._table.create(self._summarize(self._daily_sums(empty_df)))
        return start(
            log_df.writeStream.foreachBatch(self._absorb), self.output, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("days")

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/table", ["id"])

    @property
    def _trailing(self) -> dict[str, TrailingFeature]:
        """Trailing features over totals only, since features over levels depend on gap filling."""
        return {
            name: feature
            for name, feature in self.spec.trailing_columns.items()
            if set(feature.variables) <= set(self.spec.totals)
        }

    @property
    def _sums(self) -> list[str]:
        return ["target_sum", "target_count", *self._trailing]

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            self._daily_sums(batch_df)
            .groupBy("id")
            .agg(self._day_list().alias("new_days"))
        )
        updates_df = checkpoint(updates_df)
        joined_df = updates_df.join(
            self._table.read(near=updates_df).select("id", "days"), "id", "left"
        )
        daily_df = (
            joined_df.select(
                "id", inline(coalesce(concat("new_days", "days"), "new_days"))
            )
            .groupBy("id", "date")
            .agg(*(F.sum(name).alias(name) for name in self._sums))
        )
        self._table.upsert(batch_id, self._summarize(daily_df))

    def _daily_sums(self, readings_df: DataFrame) -> DataFrame:
        def values_of(*variables: str) -> Column:
            return when(col("variable").isin(*variables), col("value"))

        by_day = assign_periods(readings_df).groupBy("id", "date")
        return by_day.agg(
            F.sum(values_of(self.spec.target)).alias("target_sum"),
            count(values_of(self.spec.target)).alias("target_count"),
            *(
                F.sum(values_of(*f.variables)).alias(name)
                for name, f in self._trailing.items()
            ),
        )

    def _summarize(self, daily_df: DataFrame) -> DataFrame:
        date = col("date")
        window_days = self.spec.window
        target_date = when(col("target_count") > 0, date)
        flagged_df = daily_df.withColumns(
            {
                "is_recent": datediff(F.max(date).over(person_window()), date)
                < window_days,
                "is_first": date == F.min(date).over(person_window()),
                "is_last_rated": date == F.max(target_date).over(person_window()),
            }
        )
        elapsed_days = datediff(F.max(date), F.min(date)).cast("long")
        target_mean = try_divide("target_sum", "target_count")

        def aggregate_trailing(name: str, feature: TrailingFeature) -> Column:
            total = coalesce(F.sum(when(col("is_recent"), col(name))), lit(0.0))
            return when(
                elapsed_days + 1 >= window_days,
                total / window_days if feature.how == "mean" else total,
            )

        by_participant = flagged_df.filter(
            "is_recent OR is_first OR is_last_rated"
        ).groupBy("id")
        return by_participant.agg(
            F.max(date).alias("date"),
            (elapsed_days + FIRST_TIMEPOINT).alias("timepoint"),
            max_by(target_mean, target_date).alias(self.spec.lagged_column),
            *(
                aggregate_trailing(name, feature).alias(name)
                for name, feature in self._trailing.items()
            ),
            self._day_list().alias("days"),
        )

    def _day_list(self) -> Column:
        return collect_list(struct("date", *self._sums))
