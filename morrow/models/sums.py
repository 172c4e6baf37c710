"""Tree aggregation of vectors, such as gradients or weights, from a large number of tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# The maximum number of vectors summed per task, and of bytes summed on the driver.
FAN_IN, COLLECTED_BYTES = 64, 32 * 2**20


def sum_vectors(
    parts: DataFrame, num_senders: int, sender_bytes: float = math.inf
) -> dict[int, np.ndarray]:
    """Sum the serialized float32 ``vector`` values by ``key`` and return them in key order.

    Vectors are added in ``sender`` order, in a tree whose shape depends only on the senders, so the
    sums are bitwise identical regardless of partitioning.

    Args:
        parts: At most one row per key and sender.
        num_senders: An exclusive upper bound on the sender ids.
        sender_bytes: The size of one sender's vectors. If given, the driver finishes aggregating
            once the remaining vectors are small enough. Otherwise it collects only the final sums.
    """
    parts = parts.select("key", col("sender").cast("bigint"), "vector")
    while num_senders > 1 and num_senders * sender_bytes > COLLECTED_BYTES:
        grouped = parts.withColumn("range", expr(f"sender DIV {FAN_IN}")).groupBy(
            "key", "range"
        )
        parts = grouped.applyInArrow(_sum_adjacent_parts, parts.schema)
        num_senders = math.ceil(num_senders / FAN_IN)
    sums = parts.toArrow().sort_by("key")
    while num_senders > 1:
        sums, num_senders = _sum_adjacent_parts(sums), math.ceil(num_senders / FAN_IN)
    return {
        row["key"]: np.frombuffer(row["vector"], np.float32) for row in sums.to_pylist()
    }


def _sum_adjacent_parts(parts: pa.Table) -> pa.Table:
    """Return one partial sum per key and range of `FAN_IN` consecutive senders."""
    parts = parts.select(["key", "sender", "vector"])
    sums = {}
    for part in parts.sort_by(
        [("key", "ascending"), ("sender", "ascending")]
    ).to_pylist():
        group = part["key"], part["sender"] // FAN_IN
        sums[group] = sums.get(group, 0) + np.frombuffer(
            part["vector"], np.float32
        ).astype(float)
    rows = [
        {"key": key, "sender": sender, "vector": total.astype(np.float32).tobytes()}
        for (key, sender), total in sums.items()
    ]
    return pa.Table.from_pylist(rows, parts.schema)
