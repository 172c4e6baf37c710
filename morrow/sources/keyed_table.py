"""Idempotent upserts on plain Parquet directories, for clusters without a table format's MERGE."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from morrow.session import task_count
from morrow.sources import bucketed
from morrow.sources.files import list_directory, exists, total_bytes

_SNAPSHOT, _CHANGE = "snapshot", "change"
# Version of the initial snapshot, lower than that of any change set.
_INITIAL_VERSION = -1


class _VersionDirectory(NamedTuple):
    version: int
    is_snapshot: bool
    buckets: int
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of snapshots and change sets, each stored in its own directory.

    Change set versions increase from 0. An upsert writes only the changed rows, and a read resolves
    each key to its latest version. Snapshots are bucketed by a hash of the key, so a read shuffles
    only the changes, and compaction rewrites only the affected buckets.

    A directory is committed once Spark writes its ``_SUCCESS`` marker and is immutable afterwards,
    so an interrupted job leaves the table unchanged. Concurrent writers are not supported. Change
    sets older than the latest snapshot may be expired.

    Attributes:
        key: The upsert key columns. Rows may share a key, in which case they are replaced together.
        compact_after: Number of pending change sets that triggers compaction into a new snapshot.
        bucket_bytes: Maximum average bucket size. The table size is checked at each snapshot, and
            the whole table is rewritten into more buckets if this limit is exceeded.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    compact_after: int = 32
    bucket_bytes: int = 128 * 2**20

    def create(self, df: DataFrame, num_buckets: int | None = None) -> None:
        """Write `df` as the initial snapshot, unless the table already exists.

        Defaults to one bucket per task, or more if the size of the input files requires it.
        """
        if not any(self._folders()):
            df = self._hashed(df)
            # Store the schema separately, since an empty snapshot has no file to infer it from.
            df.limit(0).write.parquet(f"{self.path}/columns", "append")
            input_files = map(unquote, df.inputFiles())
            num_buckets = num_buckets or self._enough_buckets(
                task_count(self.spark), input_files
            )
            self._write(df, _SNAPSHOT, _INITIAL_VERSION, num_buckets)
            self._compact()

    def version(self) -> int:
        """Return the latest committed version."""
        return self._newest().version

    def upsert(
        self, version: int, updates_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> bool:
        """Upsert `updates_df` by key, and delete the keys that appear only in `deletes_df`.

        Returns False, without evaluating either DataFrame, if the table is already at or past
        `version`.
        """
        latest_dir = self._newest()
        if version <= latest_dir.version:
            return False
        changes_df = self._hashed(updates_df)
        if deletes_df is not None:
            tombstones_df = self._hashed(deletes_df.select(*self.key), deleted=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(version).cast("long"))
        self._write(changes_df, _CHANGE, version, latest_dir.buckets)
        if len(self._change_paths()) >= self.compact_after:
            self._compact()
        return True

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the buckets of the keys in `near`.

        Later upserts do not affect a DataFrame that was already returned.
        """
        bucket_ids = (
            range(self._newest().buckets) if near is None else self._buckets_of(near)
        )
        return (
            self._current(bucket_ids).filter(~col("_deleted")).drop("_hash", "_deleted")
        )

    def _compact(self) -> None:
        """Merge pending changes into their buckets, or rebucket a table that has outgrown them."""
        latest_dir = self._newest()
        change_paths = self._change_paths()
        snapshot_paths = (
            f"{self.path}/{name}"
            for name in self._snapshot_files(range(latest_dir.buckets))
        )
        num_buckets = self._enough_buckets(
            latest_dir.buckets, [*snapshot_paths, *change_paths]
        )
        if num_buckets > latest_dir.buckets:
            self._write(
                self._hashed(self.read()), _SNAPSHOT, latest_dir.version, num_buckets
            )
        elif change_paths:
            # Keep tombstones so that an emptied bucket still supersedes its older files.
            compacted_df = self._current(
                self._buckets_of(self.spark.read.parquet(*change_paths))
            )
            self._write(compacted_df, _SNAPSHOT, latest_dir.version, num_buckets)

    def _enough_buckets(self, num_buckets: int, paths: Iterable[str]) -> int:
        """Double `num_buckets` until the data in `paths` fits. Doubling keeps full rewrites rare."""
        size_bytes = total_bytes(self.spark, paths)
        while size_bytes > num_buckets * self.bucket_bytes:
            num_buckets *= 2
        return num_buckets

    def _current(self, bucket_ids: Collection[int]) -> DataFrame:
        """Return the current rows of the given buckets, including uncompacted tombstones."""
        snapshot_df = self._snapshot(bucket_ids).filter(~col("_deleted"))
        if not (change_paths := self._change_paths()):
            return snapshot_df
        schema = StructType(list(snapshot_df.schema)).add("_version", "long")
        changes_df = self.spark.read.schema(schema).parquet(*change_paths)
        if len(bucket_ids) < (num_buckets := self._newest().buckets):
            changes_df = changes_df.filter(
                bucketed.compute_bucket_id(col("_hash"), num_buckets).isin(
                    list(bucket_ids)
                )
            )
        latest_version = F.max("_version").over(Window.partitionBy(*self.key))
        latest_df = changes_df.withColumn("_newest", latest_version).filter(
            "_version = _newest"
        )

        # Spark uses bucketing only if the hash is the sole equi-join key.
        snapshot_key, change_key = (
            struct(*(df[name] for name in self.key)) for df in (snapshot_df, changes_df)
        )
        join_condition = (
            snapshot_df["_hash"] == changes_df["_hash"]
        ) & snapshot_key.between(change_key, change_key)
        unchanged_df = snapshot_df.join(changes_df, join_condition, "left_anti")
        return unchanged_df.unionByName(latest_df.select(snapshot_df.columns))

    def _snapshot(self, bucket_ids: Collection[int]) -> DataFrame:
        files = self._snapshot_files(bucket_ids)
        num_buckets = self._newest().buckets
        schema = self.spark.read.parquet(f"{self.path}/columns").schema
        return bucketed.read(self.spark, self.path, files, schema, "_hash", num_buckets)

    def _snapshot_files(self, bucket_ids: Collection[int]) -> list[str]:
        """List each bucket's latest files among the snapshots with the current bucket count."""
        files, missing_ids, num_buckets = [], set(bucket_ids), self._newest().buckets
        for directory in filter(
            lambda d: d.is_snapshot and d.buckets == num_buckets, self._folders()
        ):
            bucket_files = bucketed.list_files_by_bucket(
                self.spark, f"{self.path}/{directory.name}"
            )
            files += [
                f"{directory.name}/{name}"
                for n in missing_ids & bucket_files.keys()
                for name in bucket_files[n]
            ]
            if not (missing_ids := missing_ids - bucket_files.keys()):
                break
        return files

    def _buckets_of(self, keys_df: DataFrame) -> set[int]:
        bucket_expr = bucketed.compute_bucket_id(self._hash(), self._newest().buckets)
        return {
            bucket_id
            for (bucket_id,) in keys_df.select(bucket_expr).distinct().collect()
        }

    def _hash(self) -> Column:
        return xxhash64(*self.key)

    def _hashed(self, df: DataFrame, deleted: bool = False) -> DataFrame:
        return df.withColumns({"_hash": self._hash(), "_deleted": lit(deleted)})

    def _write(self, df: DataFrame, kind: str, version: int, num_buckets: int) -> None:
        # A unique suffix keeps a retry from colliding with the partial output of a failed attempt.
        path = f"{self.path}/{kind}_{version}_{num_buckets}_{uuid4().hex}"
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if kind == _SNAPSHOT:
            bucketed.write(df, path, "_hash", num_buckets, write_options)
        else:
            df.write.options(**write_options).parquet(path)

    def _newest(self) -> _VersionDirectory:
        for directory in self._folders():
            return directory
        raise FileNotFoundError(f"there is no table in {self.path}")

    def _change_paths(self) -> list[str]:
        change_dirs = takewhile(
            lambda directory: not directory.is_snapshot, self._folders()
        )
        return [f"{self.path}/{directory.name}" for directory in change_dirs]

    def _folders(self) -> Iterator[_VersionDirectory]:
        """Yield the committed version directories, newest first."""
        version_dirs = []
        for name in list_directory(self.spark, self.path):
            if name.startswith((_SNAPSHOT, _CHANGE)):
                kind, version, num_buckets, _ = name.split("_")
                version_dirs.append(
                    _VersionDirectory(
                        int(version), kind == _SNAPSHOT, int(num_buckets), name
                    )
                )
        for directory in sorted(version_dirs, reverse=True):
            if exists(self.spark, f"{self.path}/{directory.name}/_SUCCESS"):
                yield directory
