"""Exact token counts for a corpus, and the smoothed unigram model built from them.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are
broadcast, using a cutoff measured from the counts. They cover most tokens, and excluding them
removes the corpus's hot keys from the join that looks up the remaining words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    length,
    log10,
    pmod,
    zeroifnull,
)

from morrow.llm.arrays import pack_lists, make_struct_array
from morrow.llm.batches import map_partition_slabs
from morrow.llm.corpus import stage_to_parquet
from morrow.llm.maxent import WordClasses, Tokens

# Additive smoothing: the pseudocount added to every word, including unknown ones.
SMOOTHING = 0.5
# Maximum number of words to broadcast, at 16 bytes each. Does not affect results.
MAX_BROADCAST_WORDS = 2**20

_SLABS_PER_BATCH = 16


class CommonWords(NamedTuple):
    """The most frequent `words` as sorted hashes, and the log10 of their smoothed counts."""

    words: np.ndarray
    log_counts: np.ndarray

    def look_up(self, tokens: Tokens) -> dict[str, np.ndarray | pa.Array]:
        """Sum the ``log_counts`` of each text's common tokens and return the rest as ``others``."""
        hashes = tokens.hashes.view(np.int64)
        words, inverse = np.unique(hashes, return_inverse=True)
        vocab_idx = self.words.searchsorted(words)
        is_common = self.words.searchsorted(words, side="right") > vocab_idx
        log_counts = np.zeros(len(words))
        log_counts[is_common] = self.log_counts[vocab_idx[is_common]]
        unmatched_idx = np.flatnonzero(~is_common.take(inverse))
        return {
            "log_counts": tokens.per_text(log_counts.take(inverse)),
            "others": pack_lists(
                hashes.take(unmatched_idx), unmatched_idx.searchsorted(tokens.bounds)
            ),
        }


@dataclass(frozen=True)
class Unigrams:
    """A unigram model holding the ``count`` of each ``word``, identified by a 64-bit hash.

    Attributes:
        tokens: Total number of tokens.
        words: Number of distinct tokens.
        common_from: Minimum count for a word to be broadcast, chosen to fit the broadcast limit.
    """

    counts: DataFrame
    tokens: int
    words: int
    common_from: int

    @classmethod
    def count(cls, texts: DataFrame) -> Self:
        partial_counts = map_partition_slabs(texts, _count, "word bigint, count bigint")
        counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        return cls.measure(stage_to_parquet(counts, "unigrams"))

    @classmethod
    def measure(cls, counts: DataFrame) -> Self:
        histogram = counts.groupBy(length(F.bin("count"))).agg(
            F.count("*"), F.sum("count")
        )
        n_words, n_tokens, min_common_count = 0, 0, 1
        for bit_length, bin_words, bin_tokens in sorted(
            histogram.collect(), reverse=True
        ):
            n_words = n_words + bin_words
            n_tokens = n_tokens + bin_tokens
            if n_words > MAX_BROADCAST_WORDS:
                min_common_count = max(min_common_count, 2**bit_length)
        return cls(counts, n_tokens, n_words, min_common_count)

    @property
    def mass(self) -> float:
        """The total smoothed count of the vocabulary plus one unknown word."""
        return self.tokens + SMOOTHING * (self.words + 1)

    def common_words(self) -> CommonWords:
        common = (
            self.counts.filter(col("count") >= self.common_from)
            .toArrow()
            .sort_by("word")
        )
        counts = common["count"].to_numpy()
        return CommonWords(common["word"].to_numpy(), np.log10(counts + SMOOTHING))

    def look_up_others(self, texts: DataFrame) -> DataFrame:
        """Return summed ``log_counts`` and ``n_unknown`` for each ``row`` that has ``others``."""
        rare_counts = self.counts.filter(col("count") < self.common_from)
        joined = texts.select("row", explode("others").alias("word")).join(
            rare_counts, "word", "left"
        )
        return joined.groupBy("row").agg(
            F.sum(log10(_smoothed_count())).alias("log_counts"),
            count_if(isnull("count")).alias("n_unknown"),
        )

    def classes(self, n_cells: int) -> WordClasses:
        """Partition the vocabulary into classes of roughly equal frequency (Mikolov et al., 2011).

        A word frequent enough to fill two cells gets a proportional number of dedicated cells, so
        fewer than `n_cells` words are collected to the driver. The unknown word's mass is spread
        over the shared cells.
        """
        min_count = max(1, -(-2 * self.tokens // n_cells))
        frequent = self.counts.filter(col("count") >= min_count).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        words, counts = (frequent[name].to_numpy() for name in ("word", "count"))
        starts = np.append(
            0, counts.cumsum() / max(1, self.tokens) * (n_cells - 1)
        ).astype(np.int64)
        dedicated_cells = starts[:-1]
        first_shared = int(starts[-1])

        n_shared = n_cells - first_shared
        rare_counts = self.counts.filter(col("count") < min_count)
        totals = (
            rare_counts.groupBy(pmod("word", n_shared))
            .agg(F.sum(_smoothed_count()))
            .toArrow()
        )
        masses = np.zeros(n_cells)
        np.add.at(masses, dedicated_cells, counts + SMOOTHING)
        masses[first_shared:] += SMOOTHING / n_shared
        masses[first_shared + totals[0].to_numpy()] += totals[1].to_numpy()
        hash_order = words.argsort()
        return WordClasses(
            words[hash_order], dedicated_cells[hash_order], first_shared, masses
        )


def _smoothed_count() -> Column:
    return zeroifnull("count") + SMOOTHING


def _count(slabs: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for hashes in batched(
        (Tokens.of(slab["text"]).hashes for slab in slabs), _SLABS_PER_BATCH
    ):
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield make_struct_array(word=words.view(np.int64), count=counts)
