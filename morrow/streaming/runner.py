"""Shared streaming helpers for file sources and exactly-once writes across restarts.

Each job stores its table in ``<output>/table`` and its checkpoint in ``<output>/progress``. A job
restarted with the same output path resumes from that checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from morrow.session import task_count
from morrow.sources.keyed_table import KeyedTable
from morrow.sources.small import from_records

BYTES_PER_TASK = 2**28

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in `input_dir` and its subdirectories as a streaming DataFrame.

    Micro-batches are limited to `files_per_batch` files if set, otherwise `BYTES_PER_TASK` per task.
    """
    # By default, Spark skips files more than a week older than the newest file it has seen.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    else:
        options["maxBytesPerTrigger"] = BYTES_PER_TASK * task_count(spark)
    return spark.readStream.load(input_dir, file_format, schema, **options)


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a `trigger_interval` such as ``"1 minute"``, or ``availableNow`` if None."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output_dir}/progress")
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the groups of a streaming aggregation into `table` whenever they change.

    No watermark is set, because late rows must always be counted. State is therefore retained for
    every group, and is stored on disk in RocksDB unless the session already sets a state store.
    """
    spark = aggregated_df.sparkSession
    table.create(from_records(spark, [], aggregated_df.schema))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_id, batch_df):
            # A replayed batch is already committed, but must be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    if spark.conf.get(_STATE_STORE_CONFIG_KEY, None):
        return start(writer, output_dir, trigger_interval)
    spark.conf.set(_STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER)
    try:
        return start(writer, output_dir, trigger_interval)
    finally:
        spark.conf.unset(_STATE_STORE_CONFIG_KEY)
