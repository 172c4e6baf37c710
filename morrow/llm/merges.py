"""Byte-pair encoding (BPE): repeatedly merge the lowest-ranked adjacent pair, leftmost first.

A piece's tokens form a doubly linked list over its byte positions, and a heap holds the ranks of
adjacent pairs. Short pieces are merged in vectorized batches, and long pieces one at a time.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from morrow.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    unpack_bytes,
)

_MAX_WIDTH = 64
_NO_RANK = 2**24
_TOMBSTONE = -1


class BpeMerger:
    def __init__(self, ranks: Mapping[bytes, int]):
        has_all_bytes = all(bytes([byte]) in ranks for byte in range(256))
        if not has_all_bytes or max(ranks.values()) >= _NO_RANK:
            raise ValueError(
                f"every single byte needs a rank, and ranks must be below {_NO_RANK}"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_RANK], np.int32)

    def merge_all(self, pieces: pa.Array) -> pa.Array:
        """Return the list of token IDs for each piece."""
        data, offsets = unpack_bytes(pieces)
        lengths = np.diff(offsets)
        widths = 2 ** np.frexp(lengths)[1]
        merged = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            if width <= _MAX_WIDTH:
                ids = self._byte_ids[
                    data[concat_ranges(offsets[bucket], lengths[bucket])]
                ]
                merged.append(self._merge_in_step(ids, lengths[bucket], width))
            else:
                id_lists = map(self.merge, pieces.take(bucket).to_pylist())
                merged.append(pa.array(id_lists, merged[0].type))
        return pa.concat_arrays(merged).take(widths.argsort(kind="stable").argsort())

    def merge(self, piece: bytes) -> list[int]:
        """Return a piece's token IDs. A heap entry is stale unless it spans exactly two tokens."""
        get_rank, size = self._ranks.get, len(piece)
        next_pos = [*range(1, size + 1), _TOMBSTONE]
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != stop:
                continue
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, _TOMBSTONE, start
            prev_start = prev_pos[start]
            next_stop = next_pos[stop]
            if (
                prev_start >= 0
                and (rank := get_rank(piece[prev_start:stop])) is not None
            ):
                heappush(heap, (rank, prev_start, stop))
            if (
                next_stop >= 0
                and (rank := get_rank(piece[start:next_stop])) is not None
            ):
                heappush(heap, (rank, start, next_stop))
        return [
            get_rank(piece[start:stop])
            for start, stop in enumerate(next_pos)
            if stop >= 0
        ]

    def _merge_in_step(
        self, byte_ids: np.ndarray, lengths: np.ndarray, width: int
    ) -> pa.Array:
        """Merge a batch of pieces, each a circular list of `width` slots whose last is empty."""
        ids = np.full(len(lengths) * width, _TOMBSTONE, np.int32)
        ids[concat_ranges(np.arange(len(lengths)) * width, lengths)] = byte_ids
        slots = np.arange(len(ids), dtype=np.int32).reshape(-1, width)
        next_pos, prev_pos = (
            np.roll(slots, shift, axis=1).ravel() for shift in (-1, 1)
        )
        heaps = _TournamentHeaps(
            self._rank_pairs(ids, np.roll(ids, -1)).reshape(-1, width)
        )

        pieces, starts, ranks = heaps.least(np.arange(len(lengths)))
        while len(pieces):
            middles = next_pos[starts]
            prev_starts = prev_pos[starts]
            next_starts = next_pos[middles]
            ids[starts], ids[middles] = ranks, _TOMBSTONE
            next_pos[starts], prev_pos[next_starts] = next_starts, starts
            heaps.update(pieces, middles, _NO_RANK)
            heaps.update(pieces, starts, self._rank_pairs(ranks, ids[next_starts]))
            heaps.update(pieces, prev_starts, self._rank_pairs(ids[prev_starts], ranks))
            pieces, starts, ranks = heaps.least(pieces)
        keep_mask = ids != _TOMBSTONE
        return pack_lists(
            ids[keep_mask], lengths_to_offsets(keep_mask.reshape(-1, width).sum(axis=1))
        )

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


class _TournamentHeaps:
    """One tournament tree per piece. Leaves are pairs; each parent holds its children's minimum."""

    def __init__(self, ranks: np.ndarray):
        self._count, self._width = ranks.shape
        nodes = np.zeros((2 * self._width, self._count), np.int32)
        nodes[self._width :] = (
            ranks * self._width + np.arange(self._width, dtype=np.int32)
        ).T
        for node in range(self._width - 1, 0, -1):
            np.minimum(nodes[2 * node], nodes[2 * node + 1], out=nodes[node])
        self._nodes = nodes.ravel()

    def least(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mergeable `pieces`, with the slot and rank of their lowest-ranked pair."""
        roots = self._nodes[self._count + pieces]
        mergeable = np.flatnonzero(roots < _NO_RANK * self._width)
        pieces = pieces[mergeable]
        roots = roots[mergeable]
        return (
            pieces,
            pieces * self._width + (roots & self._width - 1),
            roots // self._width,
        )

    def update(
        self, pieces: np.ndarray, slots: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        positions = slots & self._width - 1
        nodes = (self._width + positions).astype(np.intp)
        entries = ranks * self._width + positions
        for _ in range(self._width.bit_length() - 1):
            self._nodes[nodes * self._count + pieces] = entries
            entries = np.minimum(
                entries, self._nodes[(nodes ^ 1) * self._count + pieces]
            )
            nodes >>= 1
        self._nodes[self._count + pieces] = entries
