"""Search index blocks: construction, signature-based score upper bounds, and exact rescoring.

BM25 scores use integer arithmetic so that rankings do not depend on summation order.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morrow.llm.arrays import (
    lengths_to_offsets,
    hash_slices,
    offsets_to_segment_ids,
    pack_bytes,
    unpack_bytes,
)
from morrow.llm.bloom import BitSlicedSignatures
from morrow.llm.words import PUNCTUATION, TokenizedTexts
from morrow.models.arrays import pack_arrays, unpack_arrays

BLOCK_SCHEMA = (
    "doc_ids array<bigint>, n_documents bigint, n_terms bigint, "
    "vocabulary binary, signatures binary, frequencies binary"
)

# Term frequency thresholds. A term is added to a document's signature once per tier it reaches.
_TIERS = np.array([1, 2, 4], np.uint64)
_TERM_BATCH_SIZE = 128


@dataclass(frozen=True)
class Bm25Params:
    """The BM25 parameters k1 and b, scaled to integers."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 1 or not 0 <= self.b_percent < 100:
            raise ValueError(
                "k1 must be positive, and b at least 0 and below 100 percent"
            )


class Bm25Scorer(NamedTuple):
    """BM25 parameters with the corpus counts of non-empty `documents` and total `terms`."""

    constants: Bm25Params
    documents: int
    terms: int

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the non-negative IDF weight for each document frequency, in thousandths."""
        ratios = (
            (2 * self.documents + 2) / (2 * count + 1) for count in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def dampers(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization term of `tf_saturation` for each document length."""
        b = self.constants.b_percent
        percents = (
            100 - b + b * n * self.documents // self.terms for n in doc_lengths.tolist()
        )
        return self.constants.k1_tenths * np.fromiter(percents, np.int64)


def tf_saturation(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
    """Return the BM25 term frequency factor in millionths. It increases with the frequency."""
    return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


class TermFrequencies(NamedTuple):
    """A sparse document-term matrix: the `frequency` of each `term` per document (`owner`)."""

    vocabulary: pa.Array
    owner: np.ndarray
    term: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = TokenizedTexts(texts, PUNCTUATION)
        encoded = words.spellings().dictionary_encode()
        pairs = offsets_to_segment_ids(words.bounds) << 32 | encoded.indices.to_numpy()
        pairs, term_freqs = np.unique(pairs, return_counts=True)
        return cls(encoded.dictionary, pairs >> 32, pairs & (2**32 - 1), term_freqs)

    def keys(self) -> np.ndarray:
        """Return the signature key of each vocabulary term at each frequency tier."""
        data, offsets = unpack_bytes(self.vocabulary)
        return np.add.outer(hash_slices(data, offsets[:-1], np.diff(offsets)), _TIERS)


def build_block(documents: pa.RecordBatch) -> list[dict]:
    """Build one `BLOCK_SCHEMA` row from the `documents` that have terms, or no row if none do."""
    tf = TermFrequencies.of(documents["text"])
    if not len(tf.term):
        return []
    has_terms = np.bincount(tf.owner, minlength=len(documents)) > 0
    doc_indices = (has_terms.cumsum() - 1)[tf.owner]
    pair, tier = np.nonzero(tf.frequency[:, None] >= _TIERS.view(np.int64))
    signatures = BitSlicedSignatures.build(
        tf.keys()[tf.term[pair], tier], np.bincount(doc_indices[pair])
    )
    term_bytes, offsets = unpack_bytes(tf.vocabulary)
    deltas = np.diff(doc_indices * len(tf.vocabulary) + tf.term, prepend=0)
    block = {
        "doc_ids": documents["doc_id"].filter(has_terms).to_pylist(),
        "n_documents": has_terms.sum(),
        "n_terms": tf.frequency.sum(),
        "vocabulary": _pack_counts(term_bytes, np.diff(offsets), np.bincount(tf.term)),
        "signatures": pack_arrays(signatures.columns, *signatures.shelves),
        "frequencies": _pack_counts(deltas, tf.frequency),
    }
    return [block]


class Vocabulary:
    """A block's distinct term strings and their document frequencies."""

    def __init__(self, packed: bytes):
        term_bytes, lengths, self.holders = unpack_arrays(packed)
        self._terms = pack_bytes(term_bytes, lengths_to_offsets(lengths))

    def find(self, terms: pa.Array) -> np.ndarray:
        """Return the block-local ID of each of `terms`, or -1 if it is missing."""
        return pc.index_in(terms, self._terms).fill_null(-1).to_numpy()


class IndexBlock:
    """A `BLOCK_SCHEMA` row, deserialized for scoring against `query_terms`."""

    def __init__(self, row: Mapping, query_terms: pa.Array, scorer: Bm25Scorer):
        vocabulary = Vocabulary(row["vocabulary"])
        self._numbers = vocabulary.find(query_terms)
        self._stride = len(vocabulary.holders)
        columns, *signature_arrays = unpack_arrays(row["signatures"])
        self._signatures = BitSlicedSignatures(columns, signature_arrays)
        deltas, term_freqs = unpack_arrays(row["frequencies"])
        self._pairs = deltas.cumsum(dtype=np.int64)
        self._frequencies = term_freqs.astype(np.int64)

        starts = self._pairs.searchsorted(np.arange(len(columns)) * self._stride)
        self._dampers = scorer.dampers(np.add.reduceat(self._frequencies, starts))
        max_tf = np.maximum.reduceat(self._frequencies, starts)
        tier_max_tf = np.vstack(
            [np.minimum.outer(_TIERS[1:].view(np.int64) - 1, max_tf), max_tf]
        )
        self._rises = np.diff(
            tf_saturation(tier_max_tf, self._dampers), axis=0, prepend=0
        )

    def upper_bounds(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score for the given `TermFrequencies.keys`.

        Each tier that matches the signature adds the score increment up to its maximum frequency.
        """
        sums = 0
        for batch in _term_batch_slices(len(keys)):
            bitmaps = np.bitwise_and.accumulate(
                self._signatures.may_hold(keys[batch]), axis=1
            )
            bits = np.unpackbits(bitmaps.reshape(len(bitmaps), -1), axis=1)
            sums = sums + weights[batch].astype(np.float64) @ bits
        weight_by_tier = sums.reshape(len(_TIERS), -1).take(
            self._signatures.columns, axis=1
        )
        return (weight_by_tier.astype(np.int64) * self._rises).sum(axis=0)

    def scores(
        self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact scores of `documents` for `terms`, which index the query terms."""
        scores = np.zeros(len(documents), np.int64)
        for batch in _term_batch_slices(len(terms)):
            term_ids = self._numbers[terms[batch]]
            pairs = documents[:, None] * self._stride + term_ids
            indices = np.minimum(self._pairs.searchsorted(pairs), len(self._pairs) - 1)
            is_match = (self._pairs[indices] == pairs) & (term_ids >= 0)
            tf_factors = tf_saturation(
                self._frequencies[indices] * is_match, self._dampers[documents, None]
            )
            scores += tf_factors @ weights[batch]
        return scores


def _term_batch_slices(n_terms: int) -> Iterator[slice]:
    return (
        slice(start, start + _TERM_BATCH_SIZE)
        for start in range(0, n_terms, _TERM_BATCH_SIZE)
    )


def _pack_counts(*arrays: np.ndarray) -> bytes:
    return pack_arrays(
        *(array.astype(np.min_scalar_type(array.max())) for array in arrays)
    )
