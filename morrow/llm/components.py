"""Connected components using union-find within tasks and pointer jumping across tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from morrow.llm.arrays import make_struct_array
from morrow.llm.batches import per_groups
from morrow.llm.corpus import stage_to_parquet, aggregate_for_skew_join

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge in `links` must point from a ``node`` to a smaller ``root``. Each iteration merges the
    roots of any node that has several, then redirects every edge to its root's parent. Edges are
    only grouped by ``node``, so a giant component is never shuffled into a single task.
    """
    while True:
        links = stage_to_parquet(
            per_groups(links, ["node"], _contract_edges, EDGE_SCHEMA).distinct(),
            "links",
        )
        min_root = F.min("root").alias("above")
        root_count = count("*").alias("roots")
        parents = aggregate_for_skew_join(links, "node", min_root, root_count)
        joined = links.join(parents.withColumnRenamed("node", "root"), "root", "left")
        unresolved_nodes = joined.filter(isnotnull("above")).select("node")
        if unresolved_nodes.union(
            parents.filter(col("roots") > 1).select("node")
        ).isEmpty():
            return links
        compressed_edges = joined.select(
            "node", coalesce("above", "root").alias("root")
        )
        links = compressed_edges.mapInArrow(_contract_edge_batches, EDGE_SCHEMA)


def find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on nodes ``range(size)`` and return the smallest connected node for each."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_edges(links: pa.RecordBatch) -> pa.Array:
    """Reduce `links` to one edge per non-root node, pointing to its component's smallest node."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_roots(len(nodes), *np.split(node_indices, 2))]
    return make_struct_array(node=nodes[nodes != roots], root=roots[nodes != roots])


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(_contract_edges(batch))
