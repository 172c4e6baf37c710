"""Two class-conditional Kneser-Ney models over all unigrams and bigrams of a labelled sample.

Both are three-level interpolated models (Chen and Goodman, 1999). Bigrams back off to unigrams,
which are counted once per distinct preceding word. Unigrams back off to *stems* (byte prefixes),
counted once per distinct word with that prefix, and stems back off to a uniform byte model.

Most n-grams are rare or unseen in the minority class, so per-class counts would be mostly noise,
which would mask a few insults in a long text. Each count is therefore pooled over both classes and
split between them by the n-gram's *lean*: its toxic-class log-odds relative to the corpus prior.
Without evidence of its own, a word inherits the lean of its stem and a bigram that of its two
words, so a rare n-gram has the pooled counts in both models.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    rint,
    shiftleft,
    struct,
    when,
)

from morrow.llm.arrays import offsets_to_segment_ids, make_struct_array
from morrow.llm.batches import map_slabs
from morrow.llm.corpus import stage_to_parquet
from morrow.llm.words import PUNCTUATION, TokenizedTexts

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# Pseudocount added to each context's backoff mass (Teh, 2006), split by the class prior. A class
# with a negligible share of a context's own counts therefore backs off entirely.
STRENGTH = 1.0
STEM_BYTES = 5
# Alphabet size of the uniform byte model: all byte values plus end-of-word.
SYMBOLS = 257
# Candidate factors by which an n-gram's odds may deviate from the lower-order estimate.
LOG_ODDS_DEVIATIONS = tuple(8.0**power for power in (-4, -3, -2, -1, 1, 2, 3, 4))
# Any number of repeats in one document weighs less than one occurrence in this many documents.
SATURATION = 3
# Evidence and leans are quantized to this unit so that sums are order-independent.
UNIT = 2**-6

_STEM, _WORD, _PAIR = range(3)
# Sentinel word hashes: three contexts, plus each context's total count and backoff mass. The keys
# of those two sums differ only in the last bit, so they are adjacent when sorted.
_ANY_STEM, _ANY_WORD, _START = 2**8, 2**16, 2**24
_TOTAL, _FREED = 0, 1
_COUNTS_SCHEMA = "level tinyint, context bigint, event bigint, count bigint, ordinary bigint, toxic bigint"


@dataclass(frozen=True)
class ClassModels:
    """Both models in a single lookup table. Words are identified by 64-bit hashes.

    Attributes:
        keys: Sorted keys: one per (context, event) pair, and two for the sums of each context.
        log_counts: The log of the discounted count or context sum, by class and key.
    """

    keys: np.ndarray
    log_counts: np.ndarray

    @classmethod
    def estimate(cls, sample: DataFrame) -> "ClassModels":
        """Fit both models on the ``text`` and ``label`` (0 or 1) columns of `sample`.

        The caller must limit the word count of `sample`: each word adds up to five 16-byte entries.
        """
        counts = map_slabs(sample, _count, _COUNTS_SCHEMA).groupBy(
            "level", "context", "event"
        )
        counts = stage_to_parquet(
            counts.agg(*(F.sum(n).alias(n) for n in ("count", *CLASSES))), "counts"
        )
        word_totals = (
            F.sum(when(col("level") == _WORD, col(name))) for name in CLASSES
        )
        n_ngrams, ordinary, toxic = counts.agg(F.count("*"), *word_totals).first()
        if not (ordinary and toxic):
            return cls(np.zeros(1, np.int64), np.zeros((2, 1), np.float32))
        log_odds = math.log(toxic / ordinary)
        return cls.from_table(
            _build_discounted_counts(
                _levels(counts, log_odds, n_ngrams), log_odds
            ).toArrow()
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "ClassModels":
        """Load the models from `table`, sorting in place to limit peak memory."""

        def read_column(name: str) -> np.ndarray:
            return np.concatenate([chunk.to_numpy() for chunk in table[name].chunks])

        keys = read_column("key")
        log_counts = np.empty((len(CLASSES), len(table)), np.float32)
        order = np.argsort(keys).astype(np.min_scalar_type(len(keys)))
        keys.sort()
        for row, name in zip(log_counts, CLASSES, strict=True):
            row[:] = read_column(name)
            row[:] = row[order]
        return cls(keys, log_counts)

    def to_table(self) -> pa.Table:
        return pa.table([self.keys, *self.log_counts], ["key", *CLASSES])

    def without_singletons(self) -> "ClassModels":
        """Return a copy without events counted once, so training texts score like unseen ones."""
        keep_mask = np.exp(self.log_counts).sum(axis=0) > 2 * (1 - DISCOUNT)
        return ClassModels(self.keys[keep_mask], self.log_counts[:, keep_mask])

    def mean_log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word log-likelihoods by class and text (0 if no words), and word counts."""
        words = TokenizedTexts(texts, PUNCTUATION)
        doc_indices = offsets_to_segment_ids(words.bounds)
        totals = [
            np.bincount(doc_indices, row, len(texts))
            for row in self.log_probabilities(words)
        ]
        return np.array(totals) / np.maximum(words.counts, 1), words.counts

    def log_probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's natural log-probability given the previous word, for each class."""
        hashes, indices, inverse = _unique_with_indices(words.hashes.view(np.int64))
        n_symbols = words.lengths[indices] + 1
        stem_lengths = np.minimum(n_symbols, STEM_BYTES)
        stems = words.stems(indices, STEM_BYTES).view(np.int64)

        symbol_logp = -math.log(SYMBOLS)
        stem_logp = self._interpolate(
            np.array([_ANY_STEM]), [0], stems, symbol_logp * stem_lengths
        )
        word_logp = self._interpolate(
            np.array([_ANY_WORD]),
            [0],
            hashes,
            stem_logp + symbol_logp * (n_symbols - stem_lengths),
        )
        prev_ids = _lag_within_text(inverse, words.bounds, len(hashes))
        contexts = np.append(hashes, _START)
        return self._interpolate(
            contexts, prev_ids, hashes[inverse], word_logp.take(inverse, axis=1)
        )

    def _interpolate(
        self,
        contexts: np.ndarray,
        indices: np.ndarray | list,
        events: np.ndarray,
        lower_logp: np.ndarray,
    ) -> np.ndarray:
        """Return ``log P(events | contexts[indices])``, or `lower_logp` for unseen contexts."""
        sums = self._find(
            np.tile(contexts, 2), np.repeat([_TOTAL, _FREED], len(contexts)), 0
        )
        total, backoff = (half.take(indices, axis=1) for half in np.hsplit(sums, 2))
        return (
            np.logaddexp(
                self._find(contexts[indices], events, -np.inf), backoff + lower_logp
            )
            - total
        )

    def _find(
        self, contexts: np.ndarray, events: np.ndarray, default: float
    ) -> np.ndarray:
        lookup_keys = (contexts << 1) ^ events
        # Sorted lookups traverse the table once, avoiding a cache miss at every step.
        order = np.argsort(lookup_keys)
        lookup_keys = lookup_keys[order]
        positions = np.searchsorted(self.keys[:-1], lookup_keys)
        hits = np.flatnonzero(self.keys[positions] == lookup_keys)
        result = np.full((len(CLASSES), len(lookup_keys)), default, np.float32)
        for row, log_counts in zip(result, self.log_counts, strict=True):
            row[order[hits]] = log_counts[positions[hits]]
        return result


def _count(sample: pa.RecordBatch) -> pa.Array:
    """Count the stems, words and bigrams in a batch, along with their per-class evidence.

    The context of a bigram is its first word, and the context of a word is its stem.
    """
    words = TokenizedTexts(sample["text"], PUNCTUATION)
    hashes = words.hashes.view(np.int64)
    doc_indices = offsets_to_segment_ids(words.bounds)
    stems = words.stems(np.arange(len(hashes)), STEM_BYTES).view(np.int64)
    levels = {
        _STEM: (np.full_like(stems, _ANY_STEM), stems),
        _WORD: (stems, hashes),
        _PAIR: (_lag_within_text(hashes, words.bounds, _START), hashes),
    }
    parts = []
    for level, (contexts, events) in levels.items():
        _, indices, inverse = _unique_with_indices((contexts << 1) ^ events)
        ngram_doc_keys, term_freqs = np.unique(
            inverse * len(sample) + doc_indices, return_counts=True
        )
        ngram_ids, ngram_docs = np.divmod(ngram_doc_keys, len(sample))
        evidence = np.rint(
            SATURATION * term_freqs / (term_freqs + SATURATION - 1) / UNIT
        )
        labels = sample["label"].to_numpy()[ngram_docs]
        parts.append(
            make_struct_array(
                level=np.full(len(indices), level, np.int8),
                context=contexts[indices],
                event=events[indices],
                count=np.bincount(inverse),
                ordinary=np.bincount(ngram_ids, evidence * (1 - labels)).astype(
                    np.int64
                ),
                toxic=np.bincount(ngram_ids, evidence * labels).astype(np.int64),
            )
        )
    return pa.concat_arrays(parts)


def _levels(counts: DataFrame, log_odds: float, n_ngrams: int) -> DataFrame:
    """Return ``context, event, count, lean`` per level. Stems and words use continuation counts."""
    stems, words, bigrams = (
        counts.filter(col("level") == n) for n in (_STEM, _WORD, _PAIR)
    )
    stem_counts = words.groupBy(col("context").alias("event")).count()
    word_counts = bigrams.groupBy("event").count()

    stems = _filter_nonzero_lean(
        _with_posterior_lean(stems, lit(0.0), log_odds, n_ngrams)
    )
    words = _join_parent_lean(words, stems, "context")
    words = _filter_nonzero_lean(
        _with_posterior_lean(words, col("context_lean"), log_odds, n_ngrams)
    )
    bigrams = _join_parent_lean(
        _join_parent_lean(bigrams, words, "context"), words, "event"
    )
    bigrams = _with_posterior_lean(
        bigrams, col("context_lean") + col("event_lean"), log_odds, n_ngrams
    )

    levels = bigrams.select("context", "event", "count", "lean")
    for context, level, continuations in (
        (_ANY_STEM, stems, stem_counts),
        (_ANY_WORD, words, word_counts),
    ):
        joined = _join_parent_lean(continuations, level, "event")
        levels = levels.union(
            joined.select(lit(context), "event", "count", "event_lean")
        )
    return levels


def _filter_nonzero_lean(df: DataFrame) -> DataFrame:
    """Broadcast the few n-grams with a nonzero lean. The sample's word limit bounds their count."""
    return broadcast(
        stage_to_parquet(df.filter(col("lean") != 0).select("event", "lean"), "leans")
    )


def _join_parent_lean(df: DataFrame, leans: DataFrame, join_key: str) -> DataFrame:
    return df.join(leans.toDF(join_key, f"{join_key}_lean"), join_key, "left").fillna(
        0, f"{join_key}_lean"
    )


def _with_posterior_lean(
    df: DataFrame, expected: Column, log_odds: float, n_ngrams: int
) -> DataFrame:
    """Add ``lean``: the `expected` value plus the posterior mean deviation from it.

    The prior assumes that only one in `n_ngrams` deviates, so sampling noise affects very few.
    """
    df = df.withColumn("expected", expected)
    toxic = col("toxic") * UNIT
    total = (col("toxic") + col("ordinary")) * UNIT
    prior_penalty = math.log(n_ngrams * len(LOG_ODDS_DEVIATIONS))
    shifts = {
        f"fit_{n}": math.log(factor)
        for n, factor in enumerate((1, *LOG_ODDS_DEVIATIONS))
    }
    log_posteriors = {}
    for name, shift in shifts.items():
        logit = col("expected") + log_odds + shift
        log_posteriors[name] = (
            toxic * logit - total * log1p(exp(logit)) - (prior_penalty if shift else 0)
        )
    df = df.withColumns(log_posteriors).withColumn("best", greatest(*log_posteriors))
    df = df.withColumns({name: exp(col(name) - col("best")) for name in log_posteriors})
    mean = sum(col(name) * shift for name, shift in shifts.items()) / sum(
        map(col, log_posteriors)
    )
    # Use a generator to stop Spark from inlining this whole expression into downstream filters.
    lean = explode(array(col("expected") + rint(mean / UNIT) * UNIT))
    return df.select("context", "event", "count", lean.alias("lean"))


def _build_discounted_counts(levels: DataFrame, log_odds: float) -> DataFrame:
    """Build the rows of the model table, splitting each count between the classes."""
    signs = dict(zip(CLASSES, (1, -1), strict=True))
    class_probs = {
        name: 1 / (1 + exp(sign * (log_odds + col("lean"))))
        for name, sign in signs.items()
    }
    levels = levels.withColumns(class_probs)

    def make_entry(event: Column, ordinary: Column, toxic: Column) -> Column:
        key = shiftleft("context", 1).bitwiseXOR(event).alias("key")
        logs = (F.log(count).cast("float") for count in (ordinary, toxic))
        return struct(
            key, *(log.alias(name) for log, name in zip(logs, CLASSES, strict=True))
        )

    discounted = make_entry(
        col("event"), *(col(name) * (col("count") - DISCOUNT) for name in CLASSES)
    )
    pseudocounts = {
        name: STRENGTH / (1 + math.exp(sign * log_odds)) for name, sign in signs.items()
    }
    total = make_entry(
        lit(_TOTAL), *(F.sum(col(n) * col("count")) + pseudocounts[n] for n in CLASSES)
    )
    backoff = make_entry(
        lit(_FREED), *(F.sum(n) * DISCOUNT + pseudocounts[n] for n in CLASSES)
    )
    sums = levels.groupBy("context").agg(array(total, backoff).alias("entries"))
    return levels.select(inline(array(discounted))).union(
        sums.select(inline("entries"))
    )


def _unique_with_indices(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct `values`, the index of one occurrence of each, and inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.int64)
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[inverse] = np.arange(len(inverse))
    return values[indices], indices, inverse


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous word's value for each word, or `fill_value` at the start of a text."""
    previous = np.insert(values, 0, fill_value)
    previous[offsets] = fill_value
    return previous[:-1]
