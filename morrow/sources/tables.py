"""Read a study's Parquet tables and write plain Parquet outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

LOG_SCHEMA = "id string, time timestamp_ntz, variable string, value double"
LOG_COLUMNS = ("id", "time", "variable", "value")

SCHEMAS = {
    "observations": f"row_no bigint, {LOG_SCHEMA}",
    "late_uploads": f"row_no bigint, batch_no int, {LOG_SCHEMA}",
    "export_lines": "line_id bigint, file_name string, line string",
    "events": "user_id bigint, ts timestamp_ntz, event_type string, value double",
    "scored_days": (
        "model string, split string, id string, date date, actual double, predicted double"
    ),
    "class_logits": (
        "score_id bigint, model string, split string, id string, date date, label int, "
        "logits array<float>"
    ),
    "network_weights": (
        "model string, layer string, unit int, weights array<float>, bias float, state_bias float"
    ),
    "id_embeddings": "id string, classifier_vector array<float>, regressor_vector array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def as_log(
    df: DataFrame, id_col: str, time_col: str, variable_col: str, value_col: str
) -> DataFrame:
    """Map timestamped readings to the log schema. The ID column may be of any orderable type."""
    return df.select(
        col(id_col).alias("id"),
        col(time_col).cast("timestamp_ntz").alias("time"),
        col(variable_col).cast("string").alias("variable"),
        col(value_col).cast("double").alias("value"),
    )


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back.

    Fails if the directory exists, so a job never overwrites or deletes earlier results.
    """
    df.write.partitionBy(*partition_by).parquet(path)
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(quoted_cols)
