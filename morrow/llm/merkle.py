"""Build a Merkle manifest: a root hash for a whole dataset and an inclusion proof for each row.

Rows are hashed to leaves. The leaves of each *section*, such as a language, form a subtree with its
own *subroot*, and the subroots form the top-level tree that yields the root. Within a tree, each
group of `arity` consecutive nodes is hashed to a parent until one node remains. The last group of a
level may be smaller. All digests are lowercase hex SHA-256 and are concatenated as strings.

Computing a level needs no join or aggregation: siblings are at fixed offsets, so ``lag`` and
``lead`` fetch them, masked by the node's child index and its group size, and the parent hash is
computed in the first child's row. Windows are partitioned by *tiles* of about a thousand nodes,
never by a whole section. All levels of a tile share one shuffle and sort, and the tile roots form
the next *tier*: a trillion rows need four tiers. Proofs are assembled top-down, so the widest rows
are never shuffled.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
    zeroifnull,
)

from morrow.llm.corpus import stage_to_parquet
from morrow.llm.positions import with_group_positions

TILE_NODES = 2**10

_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_POSITION_COLUMNS = ["section", "position"]


@dataclass(frozen=True)
class MerkleScheme:
    """Configuration for the hashed columns and tree structure of a manifest.

    Attributes:
        fields: Columns hashed into each leaf, in order.
        key: Sort key for the leaves of a section. Nulls sort first; the leaf hash breaks ties.
        section: Column that partitions rows into subtrees. The null section sorts first.
        arity: Maximum number of children per node.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    section: str = "lang"
    arity: int = 2

    def __post_init__(self) -> None:
        if not self.fields or not 2 <= self.arity <= TILE_NODES:
            raise ValueError(
                f"a leaf needs a field, and a node 2 to {TILE_NODES} children"
            )


def leaf_digest(values: Iterable[Column]) -> Column:
    """Hash `values`, encoding each as ``<bytes>:<text>``, or as ``-`` if it is null.

    The length-prefixed encoding is unambiguous: it distinguishes null from an empty string and
    preserves field boundaries.
    """
    texts = (value.cast("string") for value in values)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _digest(*(coalesce(field, lit("-")) for field in prefixed))


def build_manifest(
    df: DataFrame,
    scheme: MerkleScheme = MerkleScheme(),
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's key, `extra_columns`, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The proof has one step per level from leaf to root, holding the siblings ``before`` and
    ``after`` the path. A single leaf is its own subroot, and a single subroot is the root. Every
    row becomes a leaf, including duplicates and rows with a null key. Empty input produces an empty
    manifest. Unused columns are pruned, and the text is scanned once.
    """
    leaves = df.select(
        struct(scheme.section).alias("section"),
        col(scheme.key).alias("key"),
        leaf_digest(map(col, scheme.fields)).alias("digest"),
        struct(scheme.key, *extra_columns).alias("entry"),
    )
    section_trees = _MerkleForest.grow(stage_to_parquet(leaves, "leaves"), scheme.arity)
    subroots = section_trees.tops.select(
        lit(0).alias("section"), col("section").alias("key"), "digest"
    )
    root_tree = _MerkleForest.grow(subroots, scheme.arity)

    empty_proof = array().cast(_PROOF_SCHEMA).alias("proof")
    root = root_tree.tops.select(
        *_POSITION_COLUMNS, empty_proof, col("digest").alias("root")
    )
    subroot_proofs = root_tree.proofs(root).select(
        col("key").alias("section"),
        lit(0).cast("bigint").alias("position"),
        "proof",
        col("digest").alias("subroot"),
        "root",
    )
    leaf_proofs = section_trees.proofs(stage_to_parquet(subroot_proofs, "subroots"))
    return leaf_proofs.select(
        "entry.*", col("digest").alias("leaf"), "subroot", "root", "proof"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from `leaf`. It matches the manifest only if the row is unchanged."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def verify_proofs(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Check each proof against `leaf`, adding the computed ``folded_root`` and a ``verified`` flag.

    Also adds ``proof_sha256``, the digest of all siblings ordered by level and then left to right.
    """
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    recomputed = manifest.withColumns(
        {
            "proof_sha256": _digest(array_join(siblings, "")),
            "folded_root": compute_root_from_proof(leaf, col("proof")),
        }
    )
    return recomputed.withColumn("verified", col("folded_root") == col("root"))


def audit_dataset(
    df: DataFrame,
    manifest: DataFrame,
    trusted_root: str,
    scheme: MerkleScheme = MerkleScheme(),
) -> DataFrame:
    """Find mismatches between a dataset and its `manifest`, trusting only `trusted_root`.

    Returns the key and ``leaf`` of each distinct row whose count in `df` (``found``) differs from
    its verified count in the manifest (``proven``). A modified row appears twice, once for each
    version. A row deleted from or duplicated in both tables is not reported; detect that by
    rebuilding the manifest and comparing roots.
    """
    key = col(scheme.key)
    leaf = leaf_digest(map(col, scheme.fields))
    actual = df.groupBy(key, leaf.alias("leaf")).agg(count("*").alias("found"))
    verified = manifest.filter(
        compute_root_from_proof(col("leaf"), col("proof")) == trusted_root
    )
    expected = verified.groupBy(key, "leaf").agg(count("*").alias("proven"))
    counts = (zeroifnull(F.sum(name)).alias(name) for name in ("found", "proven"))
    combined = (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy(key, "leaf")
        .agg(*counts)
    )
    return combined.filter(col("found") != col("proven"))


class _MerkleForest(NamedTuple):
    """One Merkle tree per section, with `tiers` ordered bottom-up and the root rows in `tops`."""

    tiers: list[DataFrame]
    tops: DataFrame

    @classmethod
    def grow(cls, nodes: DataFrame, arity: int) -> Self:
        """Build the trees from `nodes`, which has ``section``, ``key`` and ``digest`` columns."""
        max_nodes = nodes.groupBy("section").count().agg(F.max("count")).first()[0] or 0
        nodes = with_group_positions(nodes, "section", "key", "digest")
        tiers = []
        while max_nodes > 1:
            levels = 1
            while arity**levels < max_nodes and arity ** (levels + 1) <= TILE_NODES:
                levels += 1
            tiers.append(_build_tier(nodes, arity, levels))
            tile_roots = tiers[-1].filter(col("position") % arity**levels == 0)
            tile_roots = tile_roots.select(
                "section",
                col("tile").alias("position"),
                _level_node_count(arity**levels).alias("count"),
                col("node").alias("digest"),
            )
            nodes = stage_to_parquet(tile_roots, "tier")
            max_nodes = -(-max_nodes // arity**levels)
        return cls(tiers, nodes)

    def proofs(self, parents: DataFrame) -> DataFrame:
        """Propagate the roots' ``proof`` and extra columns from `parents` down to the leaves."""
        inherited = [
            name
            for name in parents.columns
            if name not in (*_POSITION_COLUMNS, "proof")
        ]
        if not self.tiers:
            return self.tops.join(parents, _POSITION_COLUMNS)
        for tier in reversed(self.tiers):
            tiles = parents.select(
                "section",
                col("position").alias("tile"),
                col("proof").alias("rest"),
                *inherited,
            )
            joined = tier.join(tiles.hint("merge"), ["section", "tile"])
            parents = joined.withColumn("proof", concat("proof", "rest"))
        return parents


def _build_tier(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Add each node's ``tile`` and its ``proof`` within that tile.

    No rows are dropped. Each internal node is stored in the row of its leftmost leaf, so ``node``
    in the first row of a tile holds the tile root.
    """
    tile_window = Window.partitionBy("section", "tile").orderBy("position")
    position, node = col("position"), col("node")
    df = nodes.withColumns(
        {"tile": _integer_divide(position, arity**levels), "node": col("digest")}
    )
    steps = [f"step_{level}" for level in range(levels)]
    for level, step in enumerate(steps):
        stride = arity**level
        node_index = _integer_divide(position, stride)
        level_size = _level_node_count(stride)
        child_index = node_index % arity
        group_size = least(level_size - node_index + child_index, lit(arity))
        offsets = range(1, arity)
        before = [
            when(child_index >= n, lag(node, n * stride).over(tile_window))
            for n in offsets
        ]
        after = [
            when(child_index + n < group_size, lead(node, n * stride).over(tile_window))
            for n in offsets
        ]
        siblings = struct(
            concat_ws("", *reversed(before)).alias("before"),
            concat_ws("", *after).alias("after"),
        )
        parent = when(level_size > 1, _digest(node, col(step)["after"])).otherwise(node)
        df = df.withColumn(
            step, when((position % stride == 0) & (level_size > 1), siblings)
        )
        df = df.withColumn("node", when(position % (stride * arity) == 0, parent))

    expanding_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    path = array(
        *(last(step, ignorenulls=True).over(expanding_window) for step in steps)
    )
    return df.select(*nodes.columns, "tile", "node", array_compact(path).alias("proof"))


def _level_node_count(rows_per_node: int) -> Column:
    """Return a section's node count at the level where each node covers `rows_per_node` rows."""
    return _integer_divide(col("count") + rows_per_node - 1, rows_per_node)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)
