"""Hadoop file system helpers for listings, sizes, marker files and temporary directories."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, unhex

# Metadata files and directories that Hadoop and Spark writers create alongside the data.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, and without a trailing slash."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of the given files and directories."""
    resolved_paths = (_get_hadoop_fs_and_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directory, unless the file already exists."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete only that directory on exit."""
    temp_dir = f"{parent}/{purpose}-{uuid4().hex}"
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def list_hidden_files(spark: SparkSession, directory: str) -> list[str]:
    """List URIs of data files under `directory` that Spark skips due to a ``_`` or ``.`` prefix."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []

    def walk_data_files(statuses: Sequence[JavaObject]) -> Iterator[str]:
        for status in statuses:
            if _METADATA_FILE_PATTERN.fullmatch(status.getPath().getName()):
                continue
            if status.isDirectory():
                yield from walk_data_files(fs.listStatus(status.getPath()))
            elif status.getLen():
                yield status.getPath().toUri().toString()

    hidden_uris, pattern = [], f"{directory}/"
    while fs.globStatus(_get_hadoop_fs_and_path(spark, f"{pattern}*")[1]):
        hidden_uris += walk_data_files(
            fs.globStatus(_get_hadoop_fs_and_path(spark, f"{pattern}[_.]*")[1])
        )
        pattern += "[^_.]*/"
    return hidden_uris


def read_hidden_file_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read files from `list_hidden_files` as one row per ``line``, with the file URI as ``path``.

    Spark filters out hidden files even when their paths are passed explicitly. To bypass this, they
    are mounted under non-hidden names in Hadoop ViewFs for this read only; nothing is copied or
    renamed.
    """
    mount_table = f"morrow{uuid4().hex}"
    uris_by_name = {
        uri.encode().hex() + PurePosixPath(uri).suffix.lower(): uri for uri in uris
    }
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in uris_by_name.items()
    }
    lines_df = spark.read.options(**mounts).text(
        [f"viewfs://{mount_table}/{name}" for name in uris_by_name]
    )
    path = unhex(substring_index("_metadata.file_name", ".", 1)).cast("string")
    return lines_df.select(path.alias("path"), col("value").alias("line"))


def _get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no public API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
