"""Helpers for Spark session setup, task parallelism and broadcast variables."""

import pickle
from collections.abc import Mapping
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint often; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single preparation run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("morrow")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-heavy stage.

    Adaptive query execution sizes stages by bytes, which would leave cores idle in CPU-bound stages
    with small inputs, such as model fitting.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def broadcast[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size to the workers, along with its class definition."""
    return spark.sparkContext.broadcast(_PortablePickleWrapper(value))


class _PortablePickleWrapper:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        # Pickle arrays as out-of-band buffers to avoid an extra copy on the driver and workers.
        buffers = []
        payload = cloudpickle.dumps(self.value, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (payload,)
