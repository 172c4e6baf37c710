"""Prefix-free parsing (Boucher et al., 2019) for sorting suffixes to a fixed depth.

A *trigger* is a string selected by a rolling hash based only on its content. A *phrase* runs from
one trigger to the end of the next, so no phrase suffix that contains its entire closing trigger is
a proper prefix of another. Each text suffix consists of such a phrase suffix followed by a suffix
of the *parse*, the sequence of phrases. Text suffixes therefore sort by the dictionary's suffix
order, with ties broken by the parse's suffix order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from morrow.functions.hashing import GOLDEN_GAMMA
from morrow.llm.arrays import sliding_uint64_view, segment_ids_at, unpack_bytes

_HASHED_BYTES = 8


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser that selects triggers such that every string of `depth` bytes contains one.

    A string of `width` bytes is a trigger if its minimum rolling hash is its first or last one
    (a closed syncmer; Edgar, 2021). Unlike a divisibility test, this bounds the phrase length.
    """

    depth: int

    def __post_init__(self):
        if not 16 <= self.depth <= 2048:
            raise ValueError("the length of a repeat must be between 16 and 2048 bytes")

    @property
    def width(self) -> int:
        return (self.depth + _HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The number of bytes in a `depth`-byte string that are outside its first trigger."""
        return self.depth - self.width

    def phrases(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find the phrases in `data` that contain the start of a `depth`-byte substring.

        Returns each phrase's text index, closing trigger position, head length and tail length.
        The *head* is the bytes strictly between the starts of the previous and closing triggers.
        The *tail* is the bytes after the closing trigger that such a substring can cover.
        """
        triggers = self._triggers(data)
        text_ids = segment_ids_at(offsets, triggers)
        head_lengths = triggers - np.maximum(
            np.append(-1, triggers)[:-1] + 1, offsets[text_ids]
        )
        tail_lengths = np.minimum(
            offsets[text_ids + 1] - triggers - self.width, self.reach
        )
        valid = (tail_lengths >= 0) & (head_lengths + tail_lengths >= self.reach)
        return (
            text_ids[valid],
            triggers[valid],
            head_lengths[valid],
            tail_lengths[valid],
        )

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.width:
            return np.zeros(0, np.int64)
        hashes64 = sliding_uint64_view(data)[:-_HASHED_BYTES] * GOLDEN_GAMMA
        hashes = (hashes64 >> np.uint64(32)).astype(np.uint32)
        span = self.width - _HASHED_BYTES + 1
        minima, window_size = hashes, 1
        while window_size < span:
            step = min(window_size, span - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[span - 1 :])
        )

    def suffix_ranks(
        self,
        triggers: np.ndarray,
        heads: pa.Array,
        tails: pa.Array,
        reach: int | None = None,
    ) -> np.ndarray:
        """Rank suffixes starting in the given phrases; ranks tie iff the first `depth` bytes match.

        Row ``d`` ranks the suffixes that start ``d`` bytes before the closing trigger, with -1 if
        none is long enough. The set is prefix-free, so only suffixes in the same row can be equal.
        Each rank combines a dictionary suffix rank with a parse suffix rank.
        Widened triggers need a shorter `reach` than the parser's default.
        """
        reach = self.reach if reach is None else reach
        dictionary = _SortedStrings(triggers, heads, max(reach, 1), backwards=True)
        parse = _SortedStrings(triggers, tails, max(reach, 1), backwards=False)
        ranks = np.empty((reach + 1, len(triggers)), np.int64)
        for head_length, tail_length in enumerate(range(reach, -1, -1)):
            combined = dictionary.ranks(head_length) * len(triggers) + parse.ranks(
                tail_length
            )
            exists = (dictionary.lengths >= head_length) & (
                parse.lengths >= tail_length
            )
            ranks[head_length] = np.where(exists, combined, -1)
        return ranks


class _SortedStrings:
    """Strings sorted by trigger and then by bytes, with a longest common prefix (LCP) array."""

    def __init__(
        self, triggers: np.ndarray, strings: pa.Array, max_length: int, backwards: bool
    ):
        data, offsets = unpack_bytes(strings)
        self.lengths = np.diff(offsets)
        padded = np.zeros((len(strings), max_length), np.uint8)
        step = -1 if backwards else 1
        padded[:, ::step][
            (np.arange(max_length) < self.lengths[:, None])[:, ::step]
        ] = data
        self._order = np.lexsort(
            (self.lengths, padded.view(f"S{max_length}").ravel(), triggers)
        )

        padded, lengths, triggers = (
            x[self._order] for x in (padded, self.lengths, triggers)
        )
        padded_lcp = np.logical_and.accumulate(padded[1:] == padded[:-1], axis=1).sum(
            axis=1
        )
        lcp = np.minimum.reduce([padded_lcp, lengths[1:], lengths[:-1]])
        self._common = np.where(triggers[1:] == triggers[:-1], lcp, -1)

    def ranks(self, size: int) -> np.ndarray:
        """Return the dense rank of each string by its trigger and first `size` bytes."""
        ranks = np.zeros(len(self._order), np.int64)
        ranks[self._order[1:]] = np.cumsum(self._common < size)
        return ranks
