"""Helpers for reading, staging and joining corpus tables, and for assigning unique row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from morrow.operators.joins import LookupTable
from morrow.sources.tables import write_parquet
from morrow.sources.workspace import checkpoint, new_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in shared storage so that it survives executor loss."""
    return write_parquet(df, new_folder(df.sparkSession, label))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize `df` for a join to the documents on ``row``.

    The result is broadcast if its measured size is small enough, to avoid shuffling document text.
    """
    return LookupTable(df, ["row"]).side


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate `df` by `key` so that the result can be joined back to skewed data.

    Spark only optimizes a skewed join if both sides come directly from a shuffle. Deriving the key
    from an aggregate forces another shuffle of this small side, which lets Spark split the skewed
    partitions of the large side.
    """
    grouped = df.groupBy(col(key).alias("group"))
    return grouped.agg(F.max(key).alias(key), *aggregates).drop("group")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


class Corpus:
    """Documents with a unique surrogate key, ``row``, ordered by document ID with nulls last.

    If the IDs are unique and non-null, the key is derived from them. Otherwise the documents are
    sorted, assigned increasing keys, and checkpointed to keep those keys stable.

    Attributes:
        rows: ``row``, ``doc_id``, ``text`` (never null) and ``original``, a struct of all input
            columns.
    """

    def __init__(self, docs: DataFrame, largest_first: bool = False):
        doc_id = col("doc_id")
        rows = docs.select(
            doc_id.cast("bigint").alias("doc_id"),
            text_or_empty().alias("text"),
            struct("*").alias("original"),
        )
        null_or_duplicate_ids = (
            rows.groupBy(doc_id).count().filter(doc_id.isNull() | (col("count") > 1))
        )
        if null_or_duplicate_ids.isEmpty():
            key = bitwise_not(doc_id) if largest_first else doc_id
            # A non-nullable key lets inner and outer joins reuse the same shuffle.
            self.rows = rows.withColumn("row", coalesce(key, lit(0)))
        else:
            sort_order = (
                doc_id.desc_nulls_last() if largest_first else doc_id.asc_nulls_last()
            )
            with_partition_id = rows.withColumn("origin", spark_partition_id())
            ordered = with_partition_id.orderBy(
                sort_order, xxhash64("text"), "origin"
            ).drop("origin")
            self.rows = checkpoint(
                ordered.withColumn("row", monotonically_increasing_id())
            )

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the input documents whose ``row`` key is not in `excluded`."""
        remaining = self.rows.join(
            materialize_for_join(excluded.select("row")), "row", "left_anti"
        )
        return remaining.select("original.*")
