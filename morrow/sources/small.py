"""Driver-side I/O helpers for small, bounded data such as class lists and settings."""

import json
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local records via Arrow, so reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def write_json(spark: SparkSession, settings: Mapping, path: str) -> None:
    """Write `settings` as one line of JSON to a new directory."""
    from_records(spark, [{"value": json.dumps(settings)}], "value string").write.text(
        path
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read the settings written by `write_json`."""
    return json.loads(spark.read.text(path).first().value)
