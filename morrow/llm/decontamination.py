"""Detect and remove benchmark contamination in training documents.

The benchmark's normalized word windows (n-grams) are broadcast as a hash set. Each task scans its
documents with a sliding window and verifies every hash match by exact comparison. The corpus is
never shuffled. A benchmark that is too large for one broadcast is processed in multiple passes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_prepend,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    flatten,
    ifnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sign,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType

from morrow.llm.arrays import (
    HashSet,
    lengths_to_offsets,
    merge_spans,
    segment_ids_at,
    offsets_to_segment_ids,
    pack_lists,
    make_struct_array,
    unpack_lists,
)
from morrow.llm.batches import map_slabs, per_text
from morrow.llm.corpus import Corpus, stage_to_parquet, text_or_empty
from morrow.llm.spans import remove_spans
from morrow.llm.words import PUNCTUATION, TokenizedTexts
from morrow.session import broadcast

# Maximum bytes of window data to broadcast per pass. Approximate, since hash buckets can be uneven.
BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_WINDOW = 40
_RUNS_SCHEMA = "array<struct<first: bigint, stop: bigint, start: bigint, end: bigint>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report each document's overlap with `benchmark`, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents
    are searched for every sequence of `window` consecutive words in an item. Shorter items must
    match in full, and items without words are ignored. Any word inside a match counts as a *hit*.

    Returns one row per row of `docs`: ``doc_id``, ``n_words``, ``n_hit``, the sorted distinct
    ``item_ids`` that match, and the ``spans`` of consecutive hits as UTF-8 byte offsets, end
    exclusive. Null and empty texts have no words. Items with a null ID produce hits but are omitted
    from ``item_ids``. Non-integer item IDs are returned and sorted as strings.
    """
    runs = col("hits.runs")
    zero = lit(0).cast("bigint")
    return _scan_documents(docs, benchmark, window).select(
        "doc_id",
        "hits.n_words",
        aggregate(runs, zero, lambda acc, run: acc + run["stop"] - run["first"]).alias(
            "n_hit"
        ),
        "hits.item_ids",
        _runs_to_spans(runs).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents with no `find_contamination` hits, preserving all input columns."""
    return (
        _scan_documents(docs, benchmark, window)
        .filter(F.size("hits.runs") == 0)
        .select("original.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return all documents with contaminated spans removed. Texts without hits are unchanged."""
    scanned = _scan_documents(docs, benchmark, window)
    text = col("original.text")
    runs = col("hits.runs")
    remaining_text = remove_spans(make_valid_utf8(text), _runs_to_spans(runs)).cast(
        "string"
    )
    cleaned = when(F.size(runs) > 0, remaining_text).otherwise(text)
    return scanned.select(
        col("original").withField("text", cleaned).alias("doc")
    ).select("doc.*")


class BenchmarkWindowIndex:
    """A hash index of benchmark windows that verifies matches against their normalized text."""

    def __init__(self, windows: pa.Table):
        self.hashes = HashSet(windows["hash"].to_numpy().view(np.uint64))
        self.sizes = set(windows["size"].unique().to_pylist())
        self.phrases = windows["phrase"].combine_chunks().cast(pa.binary())
        id_lists = windows["item_ids"].combine_chunks()
        self.item_ids = id_lists.flatten().unique().sort()
        ranks = pc.index_in(id_lists.flatten(), self.item_ids)
        self.item_ranks = pack_lists(
            ranks, lengths_to_offsets(id_lists.value_lengths().to_numpy())
        )

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matching item IDs and runs of matched words for each text."""
        words = TokenizedTexts(texts, PUNCTUATION)
        no_matches = np.zeros((3, 0), np.int64)
        starts, sizes, window_ids = np.hstack([no_matches, *self._occurrences(words)])
        text_ids = segment_ids_at(words.bounds, starts)

        # Offset positions by text index so that runs from adjacent texts are not merged.
        run_starts, run_stops = merge_spans(
            starts + text_ids, starts + sizes + text_ids
        )
        run_text_ids = segment_ids_at(
            words.bounds + np.arange(len(words.bounds)), run_starts
        )
        run_starts = run_starts - run_text_ids
        run_stops = run_stops - run_text_ids
        byte_starts, byte_ends = words.byte_spans(
            run_text_ids, run_starts, run_stops - 1
        )
        offsets = words.bounds[run_text_ids]
        runs = make_struct_array(
            first=run_starts - offsets,
            stop=run_stops - offsets,
            start=byte_starts,
            end=byte_ends,
        )

        text_ids, window_ids = np.unique([text_ids, window_ids], axis=1)
        ranks, rank_offsets = unpack_lists(self.item_ranks.take(window_ids))
        text_ids, ranks = np.unique(
            [text_ids[offsets_to_segment_ids(rank_offsets)], ranks], axis=1
        )
        text_boundaries = np.arange(len(texts) + 1)
        return make_struct_array(
            n_words=words.counts,
            item_ids=pack_lists(
                self.item_ids.take(ranks), np.searchsorted(text_ids, text_boundaries)
            ),
            runs=pack_lists(runs, np.searchsorted(run_text_ids, text_boundaries)),
        )

    def _occurrences(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield the starting word indices, sizes and window indices of verified matches."""
        for size, hashes in words.window_hashes(max(self.sizes, default=0)):
            if size in self.sizes:
                starts, window_ids = self.hashes.find(hashes)
                sizes = np.full(len(starts), size)
                in_bounds = (
                    starts + size
                    <= words.bounds[segment_ids_at(words.bounds, starts) + 1]
                )
                is_exact_match = pc.equal(
                    words.phrases(starts, sizes), self.phrases.take(window_ids)
                )
                yield np.stack([starts, sizes, window_ids])[
                    :, in_bounds & np.asarray(is_exact_match)
                ]


def _scan_documents(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, the ``original`` columns and the benchmark ``hits`` for each document."""
    if window < 1:
        raise ValueError("window must be at least 1")
    has_integer_ids = isinstance(
        benchmark.select("item_id").schema[0].dataType, IntegralType
    )
    id_type = "bigint" if has_integer_ids else "string"
    items = benchmark.select(
        col("item_id").cast(id_type), text_or_empty().alias("text")
    )
    schema = f"item_id {id_type}, hash bigint, size bigint, phrase binary"
    windows = map_slabs(items, partial(_extract_windows, size=window), schema)
    windows = stage_to_parquet(windows.distinct(), "windows")
    total_bytes = (
        windows.agg(F.sum(length("phrase") + _BYTES_PER_WINDOW)).first()[0] or 0
    )
    num_passes = -(-total_bytes // BROADCAST_BYTES)
    if num_passes <= 1:
        return docs.select(
            "doc_id", struct("*").alias("original"), _match_windows(windows)
        )

    corpus = Corpus(docs)
    bucket = pmod(xxhash64("hash", "item_id"), num_passes)
    pass_results = []
    for pass_id in range(num_passes):
        hits = corpus.rows.select(
            "row", _match_windows(windows.filter(bucket == pass_id))
        )
        pass_results.append(
            stage_to_parquet(
                hits.filter(lit(pass_id == 0) | (F.size("hits.runs") > 0)), "hits"
            )
        )
    return corpus.rows.join(_combine_hits(pass_results), "row")


def _extract_windows(items: pa.RecordBatch, size: int) -> pa.Array:
    words = TokenizedTexts(items["text"], PUNCTUATION)
    _, starts, offsets = words.shingles(size)
    item_indices = offsets_to_segment_ids(offsets)
    sizes = np.minimum(words.counts, size)[item_indices]
    window_hashes = np.zeros(len(starts), np.uint64)
    for width, hashes in words.window_hashes(size):
        window_hashes[sizes == width] = hashes[starts[sizes == width]]
    return make_struct_array(
        item_id=items["item_id"].take(item_indices),
        hash=window_hashes.view(np.int64),
        size=sizes,
        phrase=words.phrases(starts, sizes),
    )


def _match_windows(windows: DataFrame) -> Column:
    spark = windows.sparkSession
    item_ids = collect_list("item_id").alias("item_ids")
    distinct_windows = windows.groupBy("hash", "size", "phrase").agg(item_ids).toArrow()
    index_bc = broadcast(spark, BenchmarkWindowIndex(distinct_windows))
    schema = f"n_words bigint, item_ids array<{dict(windows.dtypes)['item_id']}>, runs {_RUNS_SCHEMA}"
    return per_text(spark, lambda texts: index_bc.value.hits(texts), schema).alias(
        "hits"
    )


def _combine_hits(pass_results: list[DataFrame]) -> DataFrame:
    """Merge the ``hits`` from all passes into one record per ``row`` key."""
    item_ids = sort_array(array_distinct(flatten(collect_list("hits.item_ids"))))
    hits = struct(
        F.max("hits.n_words").alias("n_words"),
        item_ids.alias("item_ids"),
        _merge_hit_runs(flatten(collect_list("hits.runs"))).alias("runs"),
    )
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("row")
        .agg(hits.alias("hits"))
    )


def _merge_hit_runs(runs: Column) -> Column:
    """Merge overlapping or adjacent `runs` by splitting at the gaps that no run covers."""

    def is_gap(pair: Column) -> Column:
        return ifnull(pair["opens"]["first"] > pair["closes"]["stop"], lit(True))

    runs_by_stop = array_sort(
        runs, lambda left, right: sign(left["stop"] - right["stop"]).cast("int")
    )
    pairs = arrays_zip(
        sort_array(runs).alias("opens"),
        array_prepend(runs_by_stop, lit(None)).alias("closes"),
    )
    gaps = F.filter(pairs, is_gap)
    return zip_with(
        array_compact(gaps["opens"]),
        array_compact(gaps["closes"]),
        lambda first, last: first.withField("stop", last["stop"]).withField(
            "end", last["end"]
        ),
    )


def _runs_to_spans(runs: Column) -> Column:
    return transform(runs, lambda run: run.dropFields("first", "stop"))
