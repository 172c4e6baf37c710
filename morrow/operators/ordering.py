"""Operations over a global sort order that avoid moving all rows to a single partition.

The table is range-partitioned and sorted. State that crosses partition boundaries is computed on
the driver from one summary row per partition, then broadcast back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from morrow.sources.small import from_records
from morrow.sources.workspace import checkpoint


def with_position(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Number the rows from 0 without holes. The partitions of the result are in that order."""
    sorted_df = _sort_and_checkpoint(df, order_cols)
    summaries = sorted_df.groupBy("_block").agg(F.min("_serial"), count("*")).collect()
    offsets, start = [], 0
    for partition_id, first_row_id, row_count in sorted(summaries):
        offsets.append({"_block": partition_id, "_shift": start - first_row_id})
        start += row_count
    offsets_df = from_records(df.sparkSession, offsets, "_block int, _shift bigint")
    return sorted_df.join(broadcast(offsets_df), "_block").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def build_dense_index(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the distinct non-null values of `column` with their zero-based index in sort order."""
    return with_position(df.select(column).dropna().distinct(), [column], output_col)


def preceding_values(
    df: DataFrame, order_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each of `columns` with its last non-null value from the preceding rows."""
    sorted_df = _sort_and_checkpoint(df, order_cols)
    summaries = sorted_df.groupBy("_block").agg(
        *(
            max_by(name, when(isnotnull(name), col("_serial"))).alias(f"_before_{name}")
            for name in columns
        )
    )
    initial_values, last_values = [], {}
    for summary in summaries.toArrow().sort_by("_block").to_pylist():
        initial_values.append(last_values | {"_block": summary["_block"]})
        last_values |= {
            name: value for name, value in summary.items() if value is not None
        }
    initial_df = from_records(
        df.sparkSession, initial_values, summaries.schema.toNullable()
    )

    partition_window = Window.partitionBy("_block").orderBy("_serial")
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    values = {
        name: coalesce(
            last(name, ignorenulls=True).over(preceding_window), f"_before_{name}"
        )
        for name in columns
    }
    return (
        sorted_df.join(broadcast(initial_df), "_block")
        .withColumns(values)
        .select(df.columns)
    )


def _sort_and_checkpoint(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Spark resamples range partition boundaries on every evaluation; checkpoint to keep them stable.
    id_cols = {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return checkpoint(df.orderBy(*order_cols).withColumns(id_cols))
