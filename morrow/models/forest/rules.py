"""A class-balanced decision tree with exact splits on all rows, returned as a table of rules.

Every split between two adjacent values of a node is a candidate, yet few values are ever shuffled
(Alsabti et al. 1998). For each level, a first pass builds a class histogram over narrow bins of
every feature. That gives the exact purity of the splits at bin boundaries, and an upper bound for
those inside each bin. A second pass scans individual values, but only in the bins that could
contain the best split. The *purity* of a set of rows is the sum of their squared class weights
divided by their total weight, so a split with higher purity has lower weighted Gini impurity.

The rows are checkpointed once, in blocks that store the bin index (``stretch``) of each value. Each
pass routes rows to nodes using the splits so far, and a block emits one compressed histogram per
node.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from morrow.functions.numeric import feature_vector, translate
from morrow.models.arrays import (
    compress_arrays,
    iter_rows,
    expand_arrays,
    iter_chunks,
    to_matrix,
    to_vectors,
)
from morrow.models.forest.blocks import groups_of
from morrow.models.forest.trunk import counting_tasks
from morrow.operators.classes import count_classes
from morrow.operators.features import feature_names
from morrow.session import broadcast, task_count
from morrow.sources.small import from_records
from morrow.sources.workspace import checkpoint

DEFAULT_RULE_DEPTH = 10
# The rules are assembled on the driver, so this depth limit bounds their number.
MAX_DEPTH = 16
# Values at most GAP apart are never split. Scores or proportions within TIE count as equal.
GAP, TIE = 1e-7, 1e-9

# Bins get narrower as the row count grows. A task processes about _PART_ROWS values at a time.
_LEAST_RESOLUTION, _PART_ROWS = 64, 2**19
_BLOCK_VALUES = 2**22
# Offset per feature position, so that a single sort key orders the bins of all features.
_FEATURE_STRIDE = 2**40
_VALUE_COLUMNS = ["position", "stretch", "value", "label", "count"]
_ENTRIES_SCHEMA = "node int, part bigint, values binary"
_CANDIDATE_BINS_SCHEMA = (
    "node int, position int, stretch bigint, part bigint, run bigint, "
    "before array<bigint>, whole array<bigint>, next double"
)
_SPLITS_SCHEMA = (
    "node int, position int, threshold double, score double, left array<bigint>"
)
_RULES_SCHEMA = "node int, position int, threshold double, row_count bigint, impurity double, predicted int"


class NodeSplit(NamedTuple):
    """A split, with its `left` child's class counts and a `score` of 1 - weighted impurity."""

    node: int
    position: int
    threshold: float
    score: float
    left: list[int]


class _Histogram(NamedTuple):
    """Feature bins, each with its minimum and maximum value and a row of class `counts`."""

    position: np.ndarray
    stretch: np.ndarray
    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, histograms: Iterable[Self]) -> Self:
        """Merge `histograms` into sorted, unique bins, summing their class counts."""
        combined = cls(*map(np.concatenate, zip(*histograms, strict=True)))
        order = np.lexsort([combined.stretch, combined.position])
        position, bin_ids, low, high, counts = (
            field.take(order, axis=0) for field in combined
        )
        starts = np.flatnonzero(
            np.append(True, (np.diff(position) | np.diff(bin_ids)) != 0)
        )
        bounds = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
        counts = np.add.reduceat(counts, starts, dtype=np.int64)
        return cls(position[starts], bin_ids[starts], *bounds, counts)


class _BinnedBlock(NamedTuple):
    """Labeled rows `x`, whose `codes` index a dictionary of (`position`, `stretch`) bins."""

    x: np.ndarray
    label: np.ndarray
    codes: np.ndarray
    position: np.ndarray
    stretch: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, label: np.ndarray, resolution: int) -> Self:
        binned = np.sign(x) * np.ceil(np.log1p(np.abs(np.nan_to_num(x))) * resolution)
        keys = binned.astype(np.int64) * x.shape[1] + np.arange(x.shape[1])
        encoded = pa.array(keys.ravel()).dictionary_encode()
        bin_ids, position = np.divmod(encoded.dictionary.to_numpy(), x.shape[1])
        codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(bin_ids)))
        return cls(x, label, codes.reshape(x.shape), position.astype(np.int32), bin_ids)

    def by_node(self, level: "_Level") -> Iterator[tuple[int, np.ndarray]]:
        """Group the row indices by active node of `level`."""
        nodes, offsets = (
            np.ones(len(self.x), np.int32),
            np.arange(len(self.x)) * self.x.shape[1],
        )
        for _ in range(level.depth):
            values = self.x.take(offsets + level.position.take(nodes))
            nodes = 2 * nodes + (values > level.threshold.take(nodes))
        return ((node, rows) for node, rows in groups_of(nodes) if node in level.nodes)

    def tally(self, rows: np.ndarray, classes: int) -> _Histogram:
        codes = self.codes.take(rows, axis=0).astype(np.intp)
        values = self.x.take(rows, axis=0)
        low = np.full(len(self.stretch), np.inf)
        high = np.full(len(self.stretch), -np.inf)
        np.minimum.at(low, codes.ravel(), values.ravel())
        np.maximum.at(high, codes.ravel(), values.ravel())
        nonempty = np.flatnonzero(low <= high)
        cells = (((low <= high).cumsum() - 1) * classes).take(codes) + self.label[
            rows, None
        ]
        counts = np.bincount(cells.ravel(), minlength=len(nonempty) * classes).reshape(
            -1, classes
        )
        fields = (field[nonempty] for field in (self.position, self.stretch, low, high))
        return _Histogram(
            *fields, counts.astype(np.min_scalar_type(counts.max(initial=0)))
        )

    def counted(self, rows: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
        """Count `rows` by bin code, value and label, returning the `_VALUE_COLUMNS` arrays."""
        values = self.x[rows, self.position[codes]]
        entries = pa.table({"code": codes, "value": values, "label": self.label[rows]})
        groups = entries.group_by(entries.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).select(
            [*entries.column_names, "count_all"]
        )
        code, *other_columns = (column.to_numpy() for column in counts.columns)
        return [self.position[code], self.stretch[code], *other_columns]


class _Level(NamedTuple):
    """The active `nodes` at a `depth`, and their ancestors' splits indexed by node id."""

    depth: int
    nodes: frozenset[int]
    position: np.ndarray
    threshold: np.ndarray


def fit_tree_rules(train: DataFrame, max_depth: int = DEFAULT_RULE_DEPTH) -> DataFrame:
    """Fit a tree on all rows of `train` with balanced class weights and return its nodes.

    The root is ``node`` 1. Node k sends the rows whose feature at ``position`` is at most its
    ``threshold`` to 2k and the others to 2k + 1; both columns are null for a leaf. Each node has
    its ``row_count``, Gini ``impurity`` and ``predicted`` class. Ties go to the lowest class, or to
    the first feature and then the lowest threshold. A node is split, even for no gain, unless it
    is pure, has no separable values, or is at `max_depth`. Missing features are treated as 0.
    `train` is read several times, so materialize it first.
    """
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
    spark = train.sparkSession
    class_sizes = count_classes(train, "label")
    if not class_sizes:
        return from_records(spark, [], _RULES_SCHEMA)
    x = feature_vector(feature_names(train), each="nvl(nanvl({x}, 0), 0)").alias("x")
    label = translate(
        col("label"), {label: n for n, label in enumerate(class_sizes)}
    ).alias("label")
    counts = {1: np.array(list(class_sizes.values()))}
    splits = {}

    blocks = _checkpoint_blocks(
        train.select(label, x).dropna(), sum(class_sizes.values())
    )
    position = np.zeros(2**max_depth, np.int32)
    threshold = np.zeros(2**max_depth)
    for depth in range(max_depth):
        impure = frozenset(
            n for n in counts if n >> depth == 1 and np.count_nonzero(counts[n]) > 1
        )
        if not impure:
            break
        for split in _find_best_splits(
            blocks, _Level(depth, impure, position, threshold), counts[1]
        ):
            splits[split.node], left = split._asdict(), np.array(split.left)
            counts[2 * split.node], counts[2 * split.node + 1] = (
                left,
                counts[split.node] - left,
            )
            position[split.node], threshold[split.node] = (
                split.position,
                split.threshold,
            )
    rules = [
        _summarize_node(node, counts[node], class_sizes) | splits.get(node, {})
        for node in sorted(counts)
    ]
    return from_records(spark, rules, _RULES_SCHEMA)


def _checkpoint_blocks(df: DataFrame, row_count: int) -> DataFrame:
    resolution = max(_LEAST_RESOLUTION, math.ceil(row_count / _PART_ROWS))
    width = df.select(size("x")).first()[0]

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            iter_chunks(batches, math.ceil(_BLOCK_VALUES / width)) if width else []
        ):
            block = _BinnedBlock.of(
                to_matrix(chunk["x"], width), chunk["label"].to_numpy(), resolution
            )
            yield pa.record_batch({"block": [compress_arrays(*block)]})

    num_tasks = counting_tasks(df.sparkSession, row_count)
    return checkpoint(df.coalesce(num_tasks).mapInArrow(encode_blocks, "block binary"))


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_BinnedBlock]:
    return (_BinnedBlock(*expand_arrays(row["block"])) for row in iter_rows(batches))


def _build_histograms(
    level: _Level, classes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _decode_blocks(batches):
        for node, rows in block.by_node(level):
            histogram = compress_arrays(*block.tally(rows, classes))
            yield pa.record_batch({"node": np.int32([node]), "tally": [histogram]})


def _extract_candidate_entries(
    level: _Level, runs: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compressed `_VALUE_COLUMNS` per node and part, for its `runs` of candidate bins."""
    for block in _decode_blocks(batches):
        keys = block.position.astype(np.int64) * _FEATURE_STRIDE + block.stretch
        for node, rows in block.by_node(level):
            if node not in runs.value:
                continue
            first, last, part = runs.value[node]
            run = first.searchsorted(keys, "right") - 1
            codes = block.codes.take(rows, axis=0)
            matches = np.flatnonzero(((run >= 0) & (keys <= last[run])).take(codes))
            row = rows[matches // codes.shape[1]]
            code = codes.take(matches)
            for part_id, indices in groups_of(part[run[code]]):
                values = compress_arrays(*block.counted(row[indices], code[indices]))
                entry = {
                    "node": np.int32([node]),
                    "part": [part_id],
                    "values": [values],
                }
                yield pa.record_batch(entry)


def _find_best_splits(
    blocks: DataFrame, level: _Level, class_sizes: np.ndarray
) -> Iterator[NodeSplit]:
    """Yield the best split of each splittable node, given the `class_sizes` at the root."""
    spark = blocks.sparkSession
    num_tasks = task_count(blocks.sparkSession)

    def find_candidates(
        histograms: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_candidate_bins(
            class_sizes, *_merge_histograms(histograms)
        ).to_batches()

    histograms = blocks.mapInArrow(
        partial(_build_histograms, level, len(class_sizes)), "node int, tally binary"
    )
    by_node = histograms.repartition(min(num_tasks, len(level.nodes)), "node").groupBy(
        "node"
    )
    candidates = checkpoint(
        by_node.applyInArrow(find_candidates, _CANDIDATE_BINS_SCHEMA)
    )

    key = col("position") * _FEATURE_STRIDE + col("stretch")
    bounds = candidates.groupBy("node", "part", "run").agg(
        F.min(key).alias("first"), F.max(key)
    )
    node, part, _, first, last = map(
        np.asarray, bounds.toArrow().sort_by("first").columns
    )
    runs = {
        node_id: (first[idx], last[idx], part[idx]) for node_id, idx in groups_of(node)
    }
    values = blocks.mapInArrow(
        partial(_extract_candidate_entries, level, broadcast(spark, runs)),
        _ENTRIES_SCHEMA,
    )
    values, grouped_bins = (
        df.toDF(*df.columns)
        .repartition(num_tasks, "node", "part")
        .groupBy("node", "part")
        for df in (values, candidates)
    )
    cogrouped = values.cogroup(grouped_bins)
    splits = cogrouped.applyInArrow(
        lambda entries, bins: _evaluate_splits(class_sizes, entries, bins),
        _SPLITS_SCHEMA,
    )
    for _, group in groupby(
        sorted(NodeSplit(*row) for row in splits.collect()), attrgetter("node")
    ):
        node_splits = list(group)
        yield node_splits[
            _best_score_indices(np.array([split.score for split in node_splits]))[0]
        ]


def _merge_histograms(histograms: Iterable[pa.RecordBatch]) -> tuple[int, _Histogram]:
    """Return a node's id and its combined histogram, merging incrementally to bound memory."""
    buffer, buffered_size = [], 0
    for row in iter_rows(histograms):
        buffer.append(_Histogram(*expand_arrays(row["tally"])))
        if (buffered_size := buffered_size + buffer[-1].counts.size) >= _BLOCK_VALUES:
            buffer = [_Histogram.merged(buffer)]
            buffered_size = 0
    return row["node"], _Histogram.merged(buffer)


def _find_candidate_bins(
    class_sizes: np.ndarray, node: int, histogram: _Histogram
) -> pa.Table:
    """Return the bins in or directly after which a split may tie with the node's best.

    Each has the class counts ``before`` it and in the ``whole`` node, and the ``next`` value.
    Consecutive bins share a ``run`` id.

    Splitting rows never lowers purity. A split inside a bin is therefore bounded by the summed
    purity of the rows before the bin, the rows after it and the bin's two sides, and each side's
    purity is bounded by its largest class weight.
    """
    position, bin_ids, low, high, counts = histogram
    next_value = np.append(np.where(np.diff(position), np.nan, low[1:]), np.nan)
    totals = counts[position == 0].sum(axis=0)
    before = counts.cumsum(axis=0) - counts - np.outer(position, totals)

    right_purity = _purity((totals - before - counts) / class_sizes)
    weights = counts / class_sizes
    bin_bound = np.minimum(weights.sum(axis=1), 2 * weights.max(axis=1))
    edge_purity = np.where(
        next_value - high > GAP,
        _purity((before + counts) / class_sizes) + right_purity,
        -1,
    )
    upper_bound = np.where(
        high - low > GAP, _purity(before / class_sizes) + bin_bound + right_purity, -1
    )
    cutoff = edge_purity.max(initial=0) - 2 * TIE * (totals / class_sizes).sum()
    candidates = np.flatnonzero(np.maximum(edge_purity, upper_bound) >= cutoff)
    return pa.table(
        {
            "node": np.full(len(candidates), node, np.int32),
            "position": position[candidates],
            "stretch": bin_ids[candidates],
            "part": counts[candidates].sum(axis=1).cumsum() // _PART_ROWS,
            "run": candidates - np.arange(len(candidates)),
            "before": to_vectors(before[candidates]),
            "whole": to_vectors(np.tile(totals, (len(candidates), 1))),
            "next": next_value[candidates],
        }
    )


def _evaluate_splits(
    class_sizes: np.ndarray, entries: pa.Table, bins: pa.Table
) -> pa.Table:
    """Score the split after each value in `bins` and return those that could be the node's best."""
    tables = (
        pa.table(expand_arrays(blob.as_py()), _VALUE_COLUMNS)
        for blob in entries["values"]
    )
    values = pa.concat_tables(tables).combine_chunks()
    values, key_starts, counts = _count_classes_by_key(
        values, ["position", "value"], len(class_sizes)
    )
    bins = bins.sort_by([("position", "ascending"), ("stretch", "ascending")])
    values = values.take(key_starts)
    value = values["value"].to_numpy()
    bin_starts = _run_starts(values, ["position", "stretch"])
    lengths = np.diff(bin_starts, append=len(values))
    left = counts.cumsum(axis=0)
    before, totals = (
        to_matrix(bins[name], len(class_sizes)) for name in ("before", "whole")
    )
    left += (before - left[bin_starts] + counts[bin_starts]).repeat(lengths, axis=0)
    next_value = np.roll(value, -1)
    next_value[bin_starts + lengths - 1] = bins["next"].to_numpy()

    separable = np.flatnonzero(next_value - value > GAP)
    child_weights = (
        left[separable] / class_sizes,
        (totals[0] - left[separable]) / class_sizes,
    )
    scores = sum(map(_purity, child_weights)) / (totals[0] / class_sizes).sum()
    best = separable[top_indices := _best_score_indices(scores)]
    return pa.table(
        {
            "node": pa.repeat(bins["node"][0], len(best)),
            "position": values["position"].take(best),
            "threshold": (value[best] + next_value[best]) / 2,
            "score": scores[top_indices],
            "left": to_vectors(left[best]),
        }
    )


def _best_score_indices(scores: np.ndarray) -> np.ndarray:
    """Return the indices of scores within `TIE` of the maximum that exceed all earlier scores."""
    running_max = np.maximum.accumulate(np.append(-1, scores))
    return np.flatnonzero(
        (scores > running_max[:-1]) & (scores >= running_max[-1] - TIE)
    )


def _count_classes_by_key(
    table: pa.Table, key: list[str], classes: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return `table` sorted by `key`, with each key's start index and ``count`` per ``label``."""
    table = table.sort_by([(name, "ascending") for name in key])
    starts = _run_starts(table, key)
    group_ids = np.arange(len(starts)).repeat(np.diff(starts, append=len(table)))
    counts = np.zeros((len(starts), classes), np.int64)
    np.add.at(
        counts.ravel(),
        group_ids * classes + table["label"].to_numpy(),
        table["count"].to_numpy(),
    )
    return table, starts, counts


def _run_starts(table: pa.Table, key: list[str]) -> np.ndarray:
    changes = np.any([np.diff(table[name].to_numpy()) != 0 for name in key], axis=0)
    return np.flatnonzero(np.append(True, changes))


def _purity(weights: np.ndarray) -> np.ndarray:
    return np.square(weights).sum(axis=1) / weights.sum(axis=1).clip(
        np.finfo(float).tiny
    )


def _summarize_node(
    node: int, counts: np.ndarray, class_sizes: Mapping[int, int]
) -> dict:
    weights = counts / np.array(list(class_sizes.values()))
    proportions = weights / weights.sum()
    return {
        "node": node,
        "row_count": counts.sum(),
        "impurity": 1 - proportions @ proportions,
        "predicted": list(class_sizes)[
            np.argmax(proportions >= proportions.max() - TIE)
        ],
    }
