"""Tokenize a slab of texts into words, lowercasing ASCII letters."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from morrow.functions.hashing import GOLDEN_GAMMA, mix64
from morrow.llm.arrays import (
    lengths_to_offsets,
    hash_slices,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
)

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


class TokenizedTexts:
    """The words of `texts` as one flat sequence. A word is a run of bytes not in `separators`.

    Attributes:
        bounds: Offset of each text's first word in the sequence, followed by the total word count.
        counts: Number of words in each text.
        lengths: Length of each word in bytes.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, text_offsets = unpack_bytes(texts)
        delimited = np.insert(data, text_offsets[1:], _SPACE).tobytes()
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = np.frombuffer(delimited.translate(table), np.uint8)
        self._text_starts = text_offsets + np.arange(len(text_offsets))

        edges = np.flatnonzero(np.diff(self._data != _SPACE, prepend=False))
        self._starts = np.ascontiguousarray(edges[::2])
        self.lengths = edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_slices(self._data, self._starts, self.lengths)

    def spellings(self) -> pa.Array:
        """Return each word as a binary value."""
        edges = np.column_stack([self._starts, self._starts + self.lengths])
        words_and_gaps = pack_bytes(self._data, np.append(edges, len(self._data)))
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def stems(self, word_idx: np.ndarray, size: int) -> np.ndarray:
        """Hash the first `size` bytes of each word in `word_idx`, or the whole word if shorter."""
        prefix_lengths = np.minimum(self.lengths[word_idx], size)
        return hash_slices(self._data, self._starts[word_idx], prefix_lengths, seed=1)

    def window_hashes(self, max_size: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n-gram size from 1 to `max_size` with the rolling hash starting at each word.

        Windows can cross text boundaries. Those that run past the end of the slab are omitted.
        """
        hashes = self.hashes
        for size in range(1, max_size + 1):
            yield size, hashes
            if size < max_size:
                mixed = hashes[:-1] * GOLDEN_GAMMA
                hashes = (mixed ^ (mixed >> np.uint64(32))) + self.hashes[size:]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each text's `size`-word shingles. A shorter text yields one if it has any words.

        Returns each shingle's hash and first word index, and the offsets of each text's shingles.
        """
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        offsets = lengths_to_offsets(counts)
        first_idx = concat_ranges(self.bounds[:-1], counts)
        hashes_by_start = np.zeros(len(self.lengths), np.uint64)
        short_text_hashes = []
        for width, hashes in self.window_hashes(size):
            text_starts = self.bounds[:-1][self.counts == width]
            short_text_hashes.append((text_starts, hashes[text_starts]))
        hashes_by_start[: len(hashes)] = hashes
        for text_starts, values in short_text_hashes:
            hashes_by_start[text_starts] = values
        return mix64(hashes_by_start[first_idx]), first_idx, offsets

    def phrases(self, first_idx: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the bytes of each word range, with one space after every word."""
        word_idx = concat_ranges(first_idx, sizes)
        widths = self.lengths[word_idx] + 1
        phrase_bytes = self._data[concat_ranges(self._starts[word_idx], widths)]
        return pack_bytes(
            phrase_bytes, lengths_to_offsets(widths)[lengths_to_offsets(sizes)]
        )

    def byte_spans(
        self, text_idx: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to start and end byte offsets within their texts."""
        text_starts = self._text_starts[text_idx]
        return (
            self._starts[first_idx] - text_starts,
            self._starts[last_idx] + self.lengths[last_idx] - text_starts,
        )
