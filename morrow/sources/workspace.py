"""Shared storage for intermediate results, so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from morrow.sources.files import qualify_path, temporary_folder

RESULTS_DIR_CONFIG_KEY = "spark.morrow.results.dir"
STEPS_PER_CHECKPOINT = 5

_SCRATCH_PROPERTY = "morrow.scratch"
_logger = logging.getLogger(__name__)


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, as that is set right now.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or _parent_path(current_dir) != qualify_path(
            spark, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="morrow-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage, under this thread's `scratch` directory if set."""
    parent = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or get_app_checkpoint_dir(spark)
    return f"{parent}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[None]:
    """Store this thread's intermediate tables in a temporary directory that is deleted on exit.

    Anything needed afterwards must be written elsewhere before the context exits. Checkpoints are
    not affected; Spark cleans those up itself.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with temporary_folder(spark, get_app_checkpoint_dir(spark), job) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)


def new_result_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique result path for a job that was given no output directory.

    The path is under ``spark.morrow.results.dir`` if set, otherwise under ``results`` next to the
    application checkpoint directories. It is logged as a warning, since the caller has no other way
    to find it.
    """
    root = (
        spark.conf.get(RESULTS_DIR_CONFIG_KEY, None)
        or f"{_parent_path(get_app_checkpoint_dir(spark))}/results"
    )
    result_path = f"{root}/{purpose}-{uuid4().hex}"
    _logger.warning("No output folder was given; writing results to %s", result_path)
    return result_path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class IterativeState:
    """Context manager for an iterative job in which each step's `rows` derive from the last step's.

    The state is cached on the executors that computed it. Every few steps it is checkpointed
    instead, so losing an executor recomputes only its partitions, and only since that checkpoint.
    Steps must therefore be deterministic.
    """

    def __init__(self, initial_df: DataFrame):
        self.rows = initial_df
        self._steps = 0
        self._cached = []
        self._pinned = None

    def advance(self, df: DataFrame, skip_checkpoint: bool = False) -> DataFrame:
        """Advance the state to `df`, which the caller must materialize before the next step.

        Set `skip_checkpoint` when too little work remains to justify another checkpoint.
        """
        self._release(self.rows, self._pinned)
        self._steps += 1
        if skip_checkpoint or self._steps % STEPS_PER_CHECKPOINT:
            self.rows = df.persist()
            self._cached.append(self.rows)
        else:
            self.rows = checkpoint(df)
        return self.rows

    def pin(self, df: DataFrame) -> None:
        """Keep the current or previous step's DataFrame cached until another one is pinned."""
        self._pinned = df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release()

    def _release(self, *retained_dfs: DataFrame | None) -> None:
        for df in [
            cached_df
            for cached_df in reversed(self._cached)
            if cached_df not in retained_dfs
        ]:
            self._cached.remove(df.unpersist())


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]
