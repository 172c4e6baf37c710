"""Streaming versions of the batch aggregations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from morrow.functions.intervals import DAY, Interval
from morrow.operators.metrics import daily_averages
from morrow.operators.profile import variable_summary
from morrow.operators.resample import build_wide_panel
from morrow.sources.keyed_table import KeyedTable
from morrow.spec import MOOD_STUDY, PanelSpec
from morrow.streaming.runner import start_upsert_stream


@dataclass(frozen=True)
class StreamingAggregate:
    """Maintains a table in `output` with the result of `aggregate` over all rows received."""

    spark: SparkSession
    output: str
    key: Sequence[str]
    aggregate: Callable[[DataFrame], DataFrame]

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_upsert_stream(
            self.aggregate(stream_df), self._table, self.output, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/table", self.key)


def live_panel(
    spark: SparkSession,
    output: str,
    spec: PanelSpec = MOOD_STUDY,
    interval: Interval = DAY,
) -> StreamingAggregate:
    """Create a streaming aggregate that pivots a log into a wide panel."""
    return StreamingAggregate(
        spark, output, ["id", "date"], lambda df: build_wide_panel(df, spec, interval)
    )


def live_variable_summary(spark: SparkSession, output: str) -> StreamingAggregate:
    """Create a streaming aggregate of row and null counts, range and latest time per variable."""
    latest_time = F.max("time").alias("latest_time")
    return StreamingAggregate(
        spark, output, ["variable"], lambda df: variable_summary(df, latest_time)
    )


def live_daily_error(spark: SparkSession, output: str) -> StreamingAggregate:
    """Create a streaming aggregate of daily mean actual, prediction and error by model and split."""
    group_cols = ["model", "split"]
    return StreamingAggregate(
        spark, output, [*group_cols, "date"], lambda df: daily_averages(df, group_cols)
    )
