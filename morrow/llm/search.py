"""Ranked lexical search over bit-sliced Bloom signatures, with exact BM25 results.

The index is a table of blocks, each built from a few megabytes of documents within one partition.
A block stores exact term frequencies and document signatures, which may overestimate term presence
and frequency but never underestimate them. The weighted sum of a query's term slices gives an upper
bound on each document's score. A task computes exact scores only for documents whose bound reaches
its current top-k threshold; the rest can safely be pruned. Texts and postings are never shuffled,
so even a term or text that makes up a third of the corpus does not become a hot key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from morrow.llm.arrays import make_struct_array, find_run_starts
from morrow.llm.batches import map_partition_slabs
from morrow.llm.corpus import stage_to_parquet, text_or_empty
from morrow.llm.index_blocks import (
    BLOCK_SCHEMA,
    TermFrequencies,
    IndexBlock,
    Bm25Params,
    Bm25Scorer,
    Vocabulary,
    build_block,
)
from morrow.models.arrays import iter_rows
from morrow.session import broadcast
from morrow.sources.workspace import new_folder

BLOCK_BYTES = 4 * 2**20
# Maximum query text per pass over the index. Approximate, because hash buckets vary in size.
QUERY_BYTES = 4 * 2**20

_BYTES_PER_QUERY = 64
_TASKS_PER_MERGE = 1024
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class SearchIndex:
    """A reusable search index of all documents that contain at least one term.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. They are
    compared as exact strings. Blocks are independent, so the union of the `blocks` of two indexes
    is an index of both corpora.
    """

    blocks: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> Self:
        """Build an index of `docs` in the new directory `path`, by default a scratch directory.

        Null texts and texts without terms are excluded from the index and its statistics. Duplicate
        rows and rows with null ids are indexed as separate documents.
        """
        path = path or new_folder(docs.sparkSession, "index")
        block_type = to_arrow_type(StructType.fromDDL(BLOCK_SCHEMA))
        blocks = map_partition_slabs(
            docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text")),
            lambda batches: (
                pa.array(build_block(batch), block_type) for batch in batches
            ),
            BLOCK_SCHEMA,
            BLOCK_BYTES,
        )
        blocks.write.parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> Self:
        """Load the indexes stored in `paths` as a single index."""
        return cls(spark.read.schema(BLOCK_SCHEMA).parquet(*paths))

    def search(
        self, queries: DataFrame, k: int = 20, params: Bm25Params = Bm25Params()
    ) -> DataFrame:
        """Find the top `k` documents for each row of `queries` (columns ``item_id`` and ``text``).

        Returns ``item_id``, a one-based ``rank``, ``doc_id`` and ``score``. Only positive scores
        are returned, so null queries and queries without terms produce no rows. Terms are weighted
        by their frequency in the query. Ties are broken by ascending id, nulls last. Each row of
        `queries` is ranked independently, even if its id is null or duplicated.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        totals = (zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms"))
        scorer = Bm25Scorer(params, *self.blocks.agg(*totals).first())
        query_id = monotonically_increasing_id().alias("query")
        query_df = stage_to_parquet(
            queries.select(query_id, "item_id", text_or_empty().alias("text")),
            "queries",
        )

        total_bytes = (
            query_df.agg(F.sum(octet_length("text") + _BYTES_PER_QUERY)).first()[0] or 1
        )
        num_passes = -(-total_bytes // QUERY_BYTES)
        bucket = pmod(xxhash64("query"), num_passes)
        rankings = [
            self._rank(query_df.where(bucket == n), scorer, k)
            for n in range(num_passes)
        ]
        results = reduce(DataFrame.union, rankings).join(query_df, "query")
        return results.select("item_id", "rank", "doc_id", "score")

    def _rank(self, query_df: DataFrame, scorer: Bm25Scorer, k: int) -> DataFrame:
        """Rank documents for a batch of queries small enough to broadcast."""
        texts = query_df.select("query", "text").toArrow()
        term_freqs = TermFrequencies.of(texts["text"].combine_chunks())
        weights = (
            scorer.weights(self._holders(term_freqs.vocabulary))[term_freqs.term]
            * term_freqs.frequency
        )
        keys = term_freqs.keys()[term_freqs.term]
        query_ids = texts["query"].to_numpy()[term_freqs.owner]
        slices = [
            slice(*span)
            for span in pairwise([*find_run_starts(term_freqs.owner), len(keys)])
        ]
        queries = [
            Query(query_ids[s.start], term_freqs.term[s], keys[s], weights[s])
            for s in slices
        ]

        broadcast_queries = broadcast(
            query_df.sparkSession, (queries, term_freqs.vocabulary, scorer)
        )
        hits = self.blocks.mapInArrow(
            partial(_search_blocks, broadcast_queries, k), _HIT_SCHEMA
        )
        # Merge in two stages so that no single task receives the results of too many tasks.
        bucketed_hits = hits.withColumn(
            "merge", floor(spark_partition_id() / _TASKS_PER_MERGE)
        )
        return _top_k_hits(_top_k_hits(bucketed_hits, k, "merge"), k)

    def _holders(self, terms: pa.Array) -> np.ndarray:
        """Return the corpus-wide document frequency of each term in `terms`."""
        broadcast_terms = broadcast(self.blocks.sparkSession, terms)
        counts = self.blocks.select("vocabulary").mapInArrow(
            partial(_count_document_frequencies, broadcast_terms),
            "term bigint, holders bigint",
        )
        totals = counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
        broadcast_terms.destroy()
        doc_freqs = np.zeros(len(terms), np.int64)
        doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
        return doc_freqs


class Query(NamedTuple):
    """A query's distinct `terms`, their signature `keys`, and frequency-scaled `weights`."""

    number: int
    terms: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


class TopKCollector:
    """Tracks the top `k` documents for a query across the blocks visited so far.

    Attributes:
        best: One (negated score, null-id flag, id) row per document, in rank order.
        rescored: Number of documents that required exact scoring.
    """

    def __init__(self, query: Query, k: int):
        self.query, self.k = query, k
        self.best = np.zeros((0, 3), np.int64)
        self.rescored = 0

    def visit(self, block: IndexBlock, doc_keys: np.ndarray) -> None:
        """Update the top `k` from a block, scoring the highest bounds first to improve pruning."""
        upper_bounds = block.upper_bounds(self.query.keys, self.query.weights)
        candidates = np.flatnonzero(upper_bounds >= self._bar)
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        for doc_indices in (candidates[: self.k], candidates[self.k :]):
            if len(doc_indices := doc_indices[upper_bounds[doc_indices] >= self._bar]):
                scores = block.scores(doc_indices, self.query.terms, self.query.weights)
                hits = np.column_stack([-scores, doc_keys[doc_indices]])[
                    scores >= self._bar
                ]
                merged = np.vstack([self.best, hits])
                self.best = merged[np.lexsort(merged.T[::-1])[: self.k]]
                self.rescored += len(doc_indices)

    @property
    def _bar(self) -> int:
        return -self.best[-1, 0] if len(self.best) == self.k else 1


def _search_blocks(
    shared: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries, terms, scorer = shared.value
    collectors = [TopKCollector(query, k) for query in queries]
    for row in iter_rows(batches):
        block = IndexBlock(row, terms, scorer)
        doc_keys = np.array(
            [(doc_id is None, doc_id or 0) for doc_id in row["doc_ids"]], np.int64
        )
        for collector in collectors:
            collector.visit(block, doc_keys)
    if collectors:
        neg_scores, is_null, doc_ids = np.vstack(
            [collector.best for collector in collectors]
        ).T.copy()
        query_ids = np.repeat(
            [q.number for q in queries], [len(c.best) for c in collectors]
        )
        hits = make_struct_array(
            query=query_ids,
            doc_id=pa.array(doc_ids, mask=is_null > 0),
            score=-neg_scores,
        )
        yield pa.RecordBatch.from_struct_array(hits)


def _count_document_frequencies(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(shared.value), np.int64)
    for row in iter_rows(batches):
        vocabulary = Vocabulary(row["vocabulary"])
        term_ids = vocabulary.find(shared.value)
        doc_freqs += vocabulary.holders[term_ids] * (term_ids >= 0)
    matched_terms = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"term": matched_terms, "holders": doc_freqs[matched_terms]})


def _top_k_hits(hits: DataFrame, k: int, *extra_partition_cols: str) -> DataFrame:
    window = Window.partitionBy("query", *extra_partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
