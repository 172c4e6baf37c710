"""Near-duplicate detection using SuperMinHash, LSH banding, Jaccard verification and union-find.

1. Sketch each document once. Documents with identical shingle sets are represented by the first.
2. Bucket documents by LSH band. Buckets with the same first member, the *pivot*, form a group, so a
   document is shuffled once per pivot rather than once per band or pair.
3. Verify each group in *tiles* of bounded size that all include the pivot. A tile compares full
   shingle sets and emits a spanning forest, never all pairs. Most groups fit in one tile, and a
   large cluster of near-duplicates is connected through its pivot in linear time.
4. Run an exact pass on multi-tile groups that still have *outliers*, members outside the largest
   component. Members of that component are pruned if their distance from the pivot rules out a
   match with every outlier. For the remaining members, the group's common shingles, its *core*, are
   only counted, and a prefix filter runs on the residual shingles. The cost of a near-duplicate is
   therefore proportional to its edits. Candidates that pass the filter are compared tile by tile.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sqrt,
    struct,
    when,
    xxhash64,
)

from morrow.llm.arrays import (
    HashSet,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    make_struct_array,
    find_run_starts,
)
from morrow.llm.batches import per_groups, map_slabs
from morrow.llm.components import connected_components
from morrow.llm.corpus import (
    Corpus,
    materialize_for_join,
    stage_to_parquet,
    aggregate_for_skew_join,
)
from morrow.llm.superminhash import compute_band_keys, compute_signatures
from morrow.llm.words import WHITESPACE, TokenizedTexts
from morrow.session import task_count

# Target weight per block. A document's weight is its shingle count plus a fixed overhead.
BLOCK_WEIGHT = 2**17
_DOCUMENT_WEIGHT = 2**9
_FLOAT_TOLERANCE = 1e-9

_SKETCH_SCHEMA = (
    "row bigint, doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)
_VERIFICATION_SCHEMA = (
    "pivot bigint, node bigint, root bigint, n_shingles bigint, distance double"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters.

    The false negative probability for a pair with Jaccard similarity ``s`` is about
    ``(1 - s ** band_size) ** bands``: by default 2.5e-7 at the threshold and 7e-10 at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    band_size: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components by shingle set similarity.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields one shingle. A text that is null or has no words yields none and never matches. Shingles
    are compared by their 64-bit hashes.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the component) and ``kept``. Exactly one row per component is kept, even if it has duplicates.
    A null id is kept and used as the component id only if the component has no non-null id.
    """
    members = _find_components(Corpus(docs), similarity)
    component_ids = members.filter("kept").select(
        col("row").alias("root"), col("doc_id").alias("component_id")
    )
    return members.join(component_ids, "root").select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all their columns."""
    corpus = Corpus(docs)
    return corpus.without(_find_components(corpus, similarity).filter(~col("kept")))


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
    hashes, _, offsets = TokenizedTexts(texts, WHITESPACE).shingles(shingle_words)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_indices = find_run_starts(offsets_to_segment_ids(offsets), hashes)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _find_components(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return ``row, doc_id, n_shingles``, the component's ``root`` row and the ``kept`` flag."""
    documents = corpus.rows.select("row", "doc_id", "text")
    sketches = stage_to_parquet(
        map_slabs(documents, partial(_compute_sketches, similarity), _SKETCH_SCHEMA),
        "sketches",
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    duplicates = _with_first_row(non_empty.select("row", "digest"), "digest").select(
        "row", "first"
    )
    duplicates = stage_to_parquet(
        duplicates.filter(col("row") != col("first")), "copies"
    )

    groups = stage_to_parquet(
        _build_pivot_groups(non_empty.join(duplicates, "row", "left_anti")), "groups"
    )
    texts = documents.select("row", "text").join(
        materialize_for_join(groups.select("row").distinct()), "row"
    )
    texts = stage_to_parquet(texts, "candidates")
    tile_results = stage_to_parquet(
        _verify_candidates(_build_pivot_tiles(groups, texts), similarity), "verdicts"
    )
    roots = connected_components(_extract_edges(tile_results))

    unresolved = stage_to_parquet(
        _find_unresolved_members(tile_results, roots, similarity), "crowds"
    )
    if not unresolved.isEmpty():
        candidates = _prefix_groups(
            _with_residual_shingles(unresolved, texts, similarity), similarity
        )
        tiles = _build_all_pairs_tiles(stage_to_parquet(candidates, "suspects")).join(
            texts, "row"
        )
        roots = connected_components(
            roots.unionByName(_extract_edges(_verify_candidates(tiles, similarity)))
        )

    members = sketches.join(duplicates, "row", "left").withColumn(
        "node", coalesce("first", "row")
    )
    root = coalesce("root", "node")
    members = members.join(roots, "node", "left").select(
        "row",
        "doc_id",
        "n_shingles",
        root.alias("root"),
        (root == col("row")).alias("kept"),
    )
    return stage_to_parquet(members, "members")


def _compute_sketches(
    similarity: SimilarityConfig, documents: pa.RecordBatch
) -> pa.Array:
    hashes, offsets = build_shingle_sets(documents["text"], similarity.shingle_words)
    signatures = compute_signatures(
        hashes, offsets, similarity.bands * similarity.band_size
    )
    band_keys = compute_band_keys(signatures, similarity.bands).view(np.int64)
    digests = [
        hashlib.sha256(hashes[a:b]).digest()[:16] for a, b in pairwise(offsets.tolist())
    ]
    return make_struct_array(
        row=documents["row"],
        doc_id=documents["doc_id"],
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        buckets=pack_lists(
            band_keys.ravel(), np.arange(len(offsets)) * similarity.bands
        ),
    )


def _build_pivot_groups(sketches: DataFrame) -> DataFrame:
    """Return ``pivot, row, n_shingles`` for documents in LSH buckets with multiple members."""
    banded = sketches.select("row", "n_shingles", explode("buckets").alias("bucket"))
    members = _with_first_row(banded, "bucket")
    return members.select(col("first").alias("pivot"), "row", "n_shingles").distinct()


def _with_first_row(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a duplicate `key`, adding the minimum row id for that key as ``first``."""
    groups = aggregate_for_skew_join(
        df, key, F.min("row").alias("first"), count("*").alias("size")
    )
    return df.join(groups.filter(col("size") > 1), key)


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Add the group's block count as ``blocks`` and each member's block id as ``tile``."""
    with_counts = groups.join(
        aggregate_for_skew_join(
            groups, "pivot", _block_count(F.sum(_document_weight()))
        ),
        "pivot",
    )
    return with_counts.withColumn("tile", _block_id(col("blocks")))


def _replicate_across_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row once per block, exploding in two stages to limit fan-out per task."""
    blocks, salt = col("blocks"), col("relay")
    num_salts = ceil(sqrt(blocks))
    salted = df.withColumn("relay", explode(sequence(lit(0), num_salts - 1)))
    salted = salted.repartition(task_count(df.sparkSession), "pivot", "relay")
    return salted.withColumn(
        "tile", explode(sequence(salt, blocks - 1, num_salts))
    ).drop("relay")


def _build_pivot_tiles(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Build one tile of texts per block of each group, including the pivot in every tile."""
    members = stage_to_parquet(_assign_blocks(groups).drop("n_shingles"), "tiles").join(
        texts, "row"
    )
    needs_replication = (col("row") == col("pivot")) & (col("blocks") > 1)
    return members.filter(~needs_replication).unionByName(
        _replicate_across_tiles(members.filter(needs_replication))
    )


def _find_unresolved_members(
    tile_results: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``pivot, row, root, n_shingles`` for members that may have more matches in a group.

    Jaccard distance satisfies the triangle inequality, so two members cannot be similar if one is
    much closer to the pivot than the other. Groups with the same largest component are merged and
    keyed by that component's root.
    """
    members = tile_results.drop("root").distinct().join(roots, "node", "left")
    members = members.withColumn("root", coalesce("root", "node"))
    components = members.groupBy("pivot", "root").agg(
        F.sum(_document_weight()).alias("weight")
    )
    group_stats = aggregate_for_skew_join(
        components, "pivot", _largest_component_root(), _block_count(F.sum("weight"))
    )
    members = stage_to_parquet(
        members.join(group_stats.filter(col("blocks") > 1), "pivot"), "crowded"
    )

    main_root = col("main")
    distance = col("distance")
    outliers = members.filter(col("root") != main_root)
    numerator, denominator = similarity.ratio
    return (
        members.join(
            aggregate_for_skew_join(
                outliers, "pivot", F.min(distance).alias("nearest")
            ),
            "pivot",
        )
        .filter(
            col("nearest") - distance <= 1 - numerator / denominator + _FLOAT_TOLERANCE
        )
        .select(
            main_root.alias("pivot"), col("node").alias("row"), "root", "n_shingles"
        )
        .distinct()
    )


def _with_residual_shingles(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``rest``, the shingles of each unresolved member that are not in its group's core.

    The core is the set of shingles repeated within one sample block. The choice of core affects
    only performance, not which matches are found.
    """
    members = stage_to_parquet(_assign_blocks(unresolved), "tiles").join(texts, "row")
    samples = members.filter("tile = 0")
    schema = "pivot bigint, blocks bigint, core array<bigint>"
    cores = per_groups(
        samples, ["pivot"], partial(_find_core_shingles, similarity), schema
    )
    tiles = members.unionByName(
        _replicate_across_tiles(cores), allowMissingColumns=True
    )
    schema = (
        "pivot bigint, row bigint, root bigint, n_shingles bigint, rest array<bigint>"
    )
    residuals = per_groups(
        tiles, ["pivot", "tile"], partial(_remove_core_shingles, similarity), schema
    )
    return stage_to_parquet(residuals, "rests")


def _prefix_groups(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prefix-filter `members` into groups that cover every similar pair across components.

    With shingles ordered by ascending frequency, two sets can only be similar if both suffixes
    starting at their first shared shingle are long enough (Xiao et al., 2008). This gives each
    shingle of a set a ``reach``: the maximum size of a matching set for which it could be the first
    shared shingle. The core sorts last and is represented by a single entry.
    """
    member_columns = ["pivot", "row", "root", "n_shingles"]
    size = col("n_shingles")
    members = members.withColumn("left", size - F.size("rest"))
    residuals = members.select(
        *member_columns, "left", explode("rest").alias("shingle")
    )
    residuals = residuals.withColumn("shingle", xxhash64("pivot", "shingle"))
    shared = aggregate_for_skew_join(
        residuals, "shingle", count("*").alias("count")
    ).filter(col("count") > 1)
    frequency_window = Window.partitionBy("pivot", "row").orderBy(
        desc("count"), "shingle"
    )
    suffix_length = col("left") + row_number().over(frequency_window)
    entries = residuals.join(shared, "shingle").select(
        *member_columns, "shingle", suffix_length.alias("left")
    )
    entries = entries.union(members.select(*member_columns, xxhash64("pivot"), "left"))

    numerator, denominator = similarity.ratio
    prefixes = entries.withColumn(
        "reach", floor(col("left") * (numerator + denominator) / numerator) - size
    )
    prefixes = stage_to_parquet(
        prefixes.filter(col("reach") * denominator >= size * numerator), "prefixes"
    )
    multi_component = _filter_multi_component_groups(
        prefixes, "shingle", F.min(size).alias("smallest")
    )
    candidates = multi_component.filter(col("reach") >= col("smallest"))
    return candidates.select(
        col("least").alias("pivot"), "row", "root", "n_shingles"
    ).distinct()


def _build_all_pairs_tiles(groups: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a group, skipping pairs within its largest component."""
    weights = groups.groupBy("pivot", "root").agg(
        F.sum(_document_weight()).alias("weight")
    )
    block_counts = aggregate_for_skew_join(
        weights,
        "pivot",
        _largest_component_root(),
        _block_count(F.max("weight")).alias("main_blocks"),
        _block_count(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    in_main = col("root") == col("main")
    num_pairs = when(in_main, other_blocks).otherwise(other_blocks + main_blocks)
    paired = groups.join(block_counts.filter(other_blocks > 0), "pivot").select(
        "pivot",
        "row",
        when(in_main, other_blocks + _block_id(main_blocks))
        .otherwise(_block_id(other_blocks))
        .alias("block"),
        explode(sequence(lit(0), num_pairs - 1)).alias("partner"),
    )
    tile = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return paired.select("pivot", tile.alias("tile"), "row")


def _verify_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each member's ``root`` within its tile and ``distance`` to the pivot, if present."""
    tiles = tiles.select("pivot", "tile", "row", "text")
    return per_groups(
        tiles,
        ["pivot", "tile"],
        partial(_cluster_tiles, similarity),
        _VERIFICATION_SCHEMA,
    )


def _extract_edges(tile_results: DataFrame) -> DataFrame:
    return tile_results.select("node", "root").filter(col("node") != col("root"))


def _iter_tile_shingles(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, flattened shingle sets and set sizes for each tile."""
    hashes, offsets = build_shingle_sets(
        tiles["text"].fill_null(""), similarity.shingle_words
    )
    starts = find_run_starts(tiles["pivot"].to_numpy(), tiles["tile"].to_numpy())
    for start, stop in pairwise([*starts.tolist(), len(tiles)]):
        sizes = np.diff(offsets[start : stop + 1])
        yield slice(start, stop), hashes[offsets[start] : offsets[stop]], sizes


def _cluster_tiles(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> pa.Array:
    rows = tiles["row"].to_numpy()
    pivots = tiles["pivot"].to_numpy()
    roots = rows.copy()
    all_sizes = np.zeros_like(rows)
    distances = np.zeros(len(rows))
    for tile, shingles, sizes in _iter_tile_shingles(similarity, tiles):
        bitmaps = _shared_shingle_bitmaps(shingles, sizes)
        pivot = (rows[tile] == pivots[tile]).argmax()
        _union_similar_sets(roots[tile], bitmaps, sizes, similarity)
        overlap = _intersection_sizes(bitmaps, bitmaps[pivot])
        overlap[pivot] = sizes[pivot]
        all_sizes[tile], distances[tile] = sizes, 1 - overlap / (
            sizes + sizes[pivot] - overlap
        )
    return make_struct_array(
        pivot=pivots, node=rows, root=roots, n_shingles=all_sizes, distance=distances
    )


def _shared_shingle_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmap over the shingles that occur in more than one set."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bit_indices = np.cumsum(counts > 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_ids, bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).view(np.uint64),
    )
    return bitmaps


def _intersection_sizes(bitmaps: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps & bitmap).sum(axis=1, dtype=np.int64)


def _union_similar_sets(
    roots: np.ndarray,
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> None:
    """Merge the roots of similar sets in a tile in place, skipping pairs already connected."""
    numerator, denominator = similarity.ratio
    for member in range(1, len(sizes)):
        candidates = np.flatnonzero(roots[:member] != roots[member])
        overlap = _intersection_sizes(bitmaps[candidates], bitmaps[member])
        matches = candidates[
            denominator * overlap
            >= numerator * (sizes[candidates] + sizes[member] - overlap)
        ]
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[member])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()


def _find_core_shingles(
    similarity: SimilarityConfig, samples: pa.RecordBatch
) -> pa.Array:
    tile_starts, cores = [], []
    for tile, shingles, _ in _iter_tile_shingles(similarity, samples):
        distinct, counts = np.unique(shingles, return_counts=True)
        tile_starts.append(tile.start)
        cores.append(distinct[counts > 1].view(np.int64))
    groups = samples.take(tile_starts)
    return make_struct_array(
        pivot=groups["pivot"], blocks=groups["blocks"], core=pa.array(cores)
    )


def _remove_core_shingles(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.Array:
    residuals = []
    for tile, shingles, sizes in _iter_tile_shingles(similarity, tiles):
        core = HashSet(tiles["core"][tile].flatten().to_numpy().view(np.uint64))
        residual_indices = np.delete(np.arange(len(shingles)), core.find(shingles)[0])
        residuals.append(
            pack_lists(
                shingles[residual_indices].view(np.int64),
                residual_indices.searchsorted(lengths_to_offsets(sizes)),
            )
        )
    members = tiles.select(["pivot", "row", "root", "n_shingles"])
    return (
        members.append_column("rest", pa.concat_arrays(residuals))
        .drop_null()
        .to_struct_array()
    )


def _filter_multi_component_groups(
    members: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Keep members of multi-component groups, adding the ``least`` root and `extra_aggs`."""
    root_bounds = F.min("root").alias("least"), F.max("root").alias("most")
    groups = aggregate_for_skew_join(members, key, *root_bounds, *extra_aggs)
    return members.join(groups.filter(col("least") != col("most")), key)


def _document_weight() -> Column:
    """Return a document's weight, capped at half a block since it cannot be split across blocks."""
    return least(col("n_shingles") + _DOCUMENT_WEIGHT, lit(BLOCK_WEIGHT // 2))


def _largest_component_root() -> Column:
    """Return the root of the component with the greatest ``weight``."""
    return F.max(struct("weight", "root"))["root"].alias("main")


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT).alias("blocks")


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("row"), blocks)
