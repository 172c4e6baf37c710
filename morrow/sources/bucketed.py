"""Read and write bucketed Parquet files, so joins on the bucket column avoid a shuffle.

Spark keeps bucketing metadata only in its catalog, so the files are registered as an external table
just long enough to plan one read or write. Dropping an external table does not delete its files.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from morrow.sources.files import list_directory, qualify_path
from morrow.sources.small import from_records


def compute_bucket_id(column: Column, num_buckets: int) -> Column:
    return pmod(F.hash(column), lit(num_buckets))


def write(
    df: DataFrame,
    path: str,
    bucket_col: str,
    num_buckets: int,
    options: Mapping[str, str],
) -> None:
    """Write one file per non-empty bucket to a new directory at `path`."""
    writer = (
        df.repartition(num_buckets, bucket_col)
        .write.options(**options)
        .bucketBy(num_buckets, bucket_col)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(df.sparkSession, path)
        )


def list_files_by_bucket(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """Return the names of the files created by `write`, grouped by bucket ID."""
    files_by_bucket = defaultdict(list)
    for file_name in list_directory(spark, path):
        if bucket_match := re.match(r"part-.*_(\d+)\.", file_name):
            files_by_bucket[int(bucket_match[1])].append(file_name)
    return files_by_bucket


def read(
    spark: SparkSession,
    root: str,
    files: Sequence[str],
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read `files` under `root` as a bucketed table. The files may come from different writes."""
    if not files:
        return from_records(spark, [], schema)
    location = f"{qualify_path(spark, root)}/{{{','.join(files)}}}".replace("'", r"\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"morrow_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
