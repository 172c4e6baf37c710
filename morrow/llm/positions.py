"""Distributed row numbering for groups that are too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from morrow.operators.joins import LookupTable
from morrow.sources.workspace import checkpoint


def with_group_positions(df: DataFrame, group_col: str, *order_cols: str) -> DataFrame:
    """Add a consecutive, zero-based ``position`` within each group, and the group's row ``count``.

    `group_col` must not be null. Rows are range-partitioned and sorted, and only one offset per
    partition and group is exchanged. Rows that tie on `order_cols` may span several partitions.
    The sort samples `df` first, so it should be cheap to read.
    """
    sorted_df = df.withColumn("origin", spark_partition_id()).orderBy(
        group_col, *order_cols, "origin"
    )
    id_cols = {"block": spark_partition_id(), "serial": monotonically_increasing_id()}
    indexed_df = checkpoint(sorted_df.withColumns(id_cols))

    join_keys = [group_col, "block"]
    sizes = indexed_df.groupBy(join_keys).agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    running_window = Window.partitionBy(group_col).orderBy("block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = sizes.select(
        *join_keys,
        (F.sum("size").over(running_window) - col("size") - col("first")).alias(
            "shift"
        ),
        F.sum("size").over(group_window).alias("count"),
    )
    return indexed_df.join(LookupTable(offsets, join_keys).side, join_keys).select(
        *df.columns, (col("serial") + col("shift")).alias("position"), "count"
    )
