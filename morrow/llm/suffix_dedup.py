"""Deduplicate long byte substrings by sorting the suffixes that share a trigger.

The corpus is parsed into phrases (see `prefix_free`). Equal substrings start in phrases with the
same closing trigger, so suffixes can be partitioned by trigger and sorted independently:

1. Build the dictionary by shuffling fingerprints. An *entry* is a distinct phrase, excluding the
   bytes that start none of its suffixes, plus the start of the parse that follows. All copies of a
   passage collapse to one entry per phrase, with a count. Phrases are small and numerous, so they
   are packed into binary values by *bucket* instead of being shuffled as individual rows.
2. Sort the entries of each trigger. A trigger with a single entry needs no sorting. For the rest,
   tasks fetch the bytes and combine the dictionary and parse suffix orders to find duplicates.
3. If a trigger has too many entries to sort together, split each entry into a few *bands* of
   adjacent suffixes. The bytes covered by every suffix in a band become its new, longer trigger,
   so equal suffixes still share a key. Repeat for triggers that are still oversized.

Triggers and entries are identified by 64-bit and 128-bit fingerprints. Suffixes are compared only
up to the minimum repeat length, and no corpus-wide suffix array is built.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    ifnull,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from morrow.functions.hashing import GOLDEN_GAMMA, mix64
from morrow.llm.arrays import (
    lengths_to_offsets,
    hash_slices,
    offsets_to_segment_ids,
    pack_bytes,
    pack_lists,
    concat_ranges,
    make_struct_array,
    find_run_starts,
    unpack_bytes,
)
from morrow.llm.batches import per_groups, map_slabs, map_partition_slabs
from morrow.llm.corpus import Corpus, stage_to_parquet
from morrow.llm.prefix_free import PrefixFreeParser
from morrow.llm.spans import remove_spans
from morrow.operators.joins import LookupTable
from morrow.session import task_count

# Approximate maximum number of a trigger's entries to sort together.
BLOCK_ENTRIES = 4096
# Fraction of documents sampled to detect hot triggers. Affects partitioning only, not results.
HOT_SAMPLE = 0.01
PIECE_BYTES = 2**20
# Approximate maximum number of phrases per bucket. A task holds a whole bucket in memory.
BUCKET_PHRASES = 2**18

_ALONE, _WHOLE = -1, 0
_BANDS, _SLABS_PER_PACK = 5, 16
_LOCATION_FIELDS = [("row", "i8"), ("at", "i4"), ("head", "i2"), ("repeated", "?")]
_PHRASE_DTYPE = np.dtype([("trigger", "i8"), ("entry", "i8"), *_LOCATION_FIELDS])
_BLOCK_ENTRY_DTYPE = np.dtype([("block", "i4"), *_LOCATION_FIELDS])
_PACK_SCHEMA = "bucket bigint, pack binary"
_DICTIONARY_SCHEMA = (
    "row bigint, alone array<struct<start bigint, end bigint>>, "
    "entries array<struct<at bigint, head bigint, block bigint, repeated boolean>>"
)
_PHRASE_SCHEMA = (
    "trigger bigint, entry bigint, row bigint, at bigint, head bigint, copies bigint"
)
_ENTRY_SCHEMA = (
    "trigger bigint, block bigint, row bigint, at bigint, repeated boolean, "
    "head binary, tail binary"
)
_SORT_RESULT_SCHEMA = (
    "run struct<row bigint, start bigint, end bigint>, "
    "band struct<trigger bigint, row bigint, at bigint, repeated boolean, head binary, tail binary>"
)


def remove_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. A duplicate row counts as another occurrence of its text.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as
    end-exclusive UTF-8 byte offsets) and ``kept`` (the remaining bytes, which may include partial
    characters). Nothing is removed from null, empty or short texts.
    """
    parser = PrefixFreeParser(length)
    documents = Corpus(docs).rows.select("row", "doc_id", "text")
    texts = documents.select("row", "text")
    dictionary = stage_to_parquet(_build_dictionary(texts, parser), "dictionary")
    documents = documents.join(dictionary, "row", "left")

    # Keep this branch lazy so that it shares its shuffle of the texts with the final result.
    single_block = documents.withColumn(
        "entries", F.filter("entries", lambda e: e["block"] == _WHOLE)
    )
    resolved = _resolve_blocks(
        map_slabs(single_block, partial(_fetch_entry_context, parser), _ENTRY_SCHEMA),
        parser,
        parser.reach,
    )
    runs = reduce(
        DataFrame.union,
        _find_multi_block_runs(texts, dictionary, parser),
        resolved.select("run.*"),
    )
    unique_runs = runs.groupBy("row").agg(
        collect_list(struct("start", "end")).alias("unique")
    )

    unique_starts = concat(
        *(ifnull(col(name), array()) for name in ("alone", "unique"))
    )
    n_bytes = octet_length("text").cast("bigint")
    with_spans = documents.join(unique_runs, "row", "left").select(
        "doc_id",
        "text",
        n_bytes.alias("n_bytes"),
        _find_repeated_spans(unique_starts, n_bytes, length),
    )
    remaining_bytes = remove_spans(col("text"), col("spans"))
    return with_spans.select(
        "doc_id", "n_bytes", "spans", remaining_bytes.alias("kept")
    )


def _build_dictionary(documents: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Build the phrase dictionary, grouped by document ``row``.

    ``alone`` holds the suffix start ranges of singletons: entries that occur once and share their
    trigger with no other entry. ``entries`` lists those that still need sorting, each at its first
    occurrence. An entry's ``block`` is `_WHOLE` if one block holds all entries of its trigger, and
    positive if they are split across several.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_phrases = 2 * total_bytes // parser.reach
    buckets = max(
        task_count(documents.sparkSession), 1 + estimated_phrases // BUCKET_PHRASES
    )
    hot = np.array(_find_hot_triggers(documents, parser, buckets), np.int64)
    phrases = map_partition_slabs(
        documents, partial(_partition_phrases, parser, hot, buckets), _PACK_SCHEMA
    )
    block_entries = per_groups(
        phrases, ["bucket"], partial(_assign_blocks, hot, buckets), _PACK_SCHEMA
    )
    return per_groups(block_entries, ["bucket"], _group_by_document, _DICTIONARY_SCHEMA)


def _partition_phrases(
    parser: PrefixFreeParser,
    hot: np.ndarray,
    buckets: int,
    slabs: Iterator[pa.RecordBatch],
) -> Iterator[pa.Array]:
    """Pack phrases into buckets by trigger, or by entry for `hot` triggers to avoid skew."""
    for parsed_slabs in batched(
        map(partial(_parse_slab, parser), slabs), _SLABS_PER_PACK
    ):
        table = pa.Table.from_struct_array(pa.chunked_array(parsed_slabs))
        phrases = np.empty(len(table), _PHRASE_DTYPE)
        for name in _PHRASE_DTYPE.names[:-1]:
            phrases[name] = table[name].to_numpy()
        phrases["repeated"] = table["copies"].to_numpy() > 1
        keys = np.where(
            np.isin(phrases["trigger"], hot), phrases["entry"], phrases["trigger"]
        )
        yield _pack_by_bucket(phrases, keys, buckets)


def _assign_blocks(hot: np.ndarray, buckets: int, packs: pa.RecordBatch) -> pa.Array:
    """Deduplicate the entries of complete buckets, assign blocks and repack them by document.

    Cold triggers whose entries are all repeated have no unique suffixes and are dropped.
    """
    phrases = _unpack_buckets(packs, _PHRASE_DTYPE)
    phrases = phrases.take(phrases["trigger"].argsort())
    counts = np.diff(find_run_starts(phrases["trigger"]), append=len(phrases))
    shared_idx = np.flatnonzero((counts > 1).repeat(counts))
    shared_phrases = phrases.take(shared_idx)
    # Break ties by position so that a retried task assigns each entry to the same document.
    order = np.lexsort(
        [shared_phrases[name] for name in ("at", "row", "entry", "trigger")]
    )
    phrases.put(shared_idx, shared_phrases.take(order))
    first_idx = find_run_starts(phrases["trigger"], phrases["entry"])
    entries = phrases.take(first_idx)
    entries["repeated"] |= np.diff(first_idx, append=len(phrases)) > 1

    starts = find_run_starts(entries["trigger"])
    counts = np.diff(starts, append=len(entries))
    group_sizes = counts.repeat(counts)
    is_cold = ~np.isin(entries["trigger"], hot)
    n_blocks = np.where(is_cold, 1, buckets) * -(-group_sizes // BLOCK_ENTRIES)
    block_entries = np.empty(len(entries), _BLOCK_ENTRY_DTYPE)
    for name, _ in _LOCATION_FIELDS:
        block_entries[name] = entries[name]
    block_entries["block"] = np.select(
        [is_cold & (group_sizes == 1), is_cold & (group_sizes <= BLOCK_ENTRIES)],
        [_ALONE, _WHOLE],
        1 + entries["entry"] % n_blocks,
    )
    is_resolved = is_cold & np.logical_and.reduceat(entries["repeated"], starts).repeat(
        counts
    )
    block_entries = block_entries.compress(~is_resolved)
    return _pack_by_bucket(block_entries, block_entries["row"], buckets)


def _group_by_document(packs: pa.RecordBatch) -> pa.Array:
    """Convert complete document buckets to `_build_dictionary` rows, merging adjacent spans."""
    entries = _unpack_buckets(packs, _BLOCK_ENTRY_DTYPE)
    row_ids, doc_idx = np.unique(entries["row"], return_inverse=True)
    order = (doc_idx << 32 | entries["at"]).argsort()
    entries, doc_idx = entries.take(order), doc_idx[order]
    at, head, block = (
        entries[name].astype(np.int64) for name in ("at", "head", "block")
    )

    def collect_by_document(indices: np.ndarray, **fields: np.ndarray) -> pa.Array:
        return pack_lists(
            make_struct_array(**fields),
            doc_idx[indices].searchsorted(np.arange(len(row_ids) + 1)),
        )

    singletons = np.flatnonzero(block == _ALONE)
    pending = np.flatnonzero(block != _ALONE)
    starts = (at - head)[singletons]
    ends = at[singletons] + 1
    is_new_span = np.ones(len(singletons), bool)
    is_new_span[1:] = (starts[1:] != ends[:-1]) | (np.diff(doc_idx[singletons]) != 0)
    repeated = entries["repeated"][pending]
    return make_struct_array(
        row=row_ids,
        alone=collect_by_document(
            singletons[is_new_span],
            start=starts[is_new_span],
            end=ends[np.roll(is_new_span, -1)],
        ),
        entries=collect_by_document(
            pending,
            at=at[pending],
            head=head[pending],
            block=block[pending],
            repeated=repeated,
        ),
    )


def _pack_by_bucket(records: np.ndarray, keys: np.ndarray, buckets: int) -> pa.Array:
    """Hash-partition `records` by `keys` and serialize them as one ``pack`` per ``bucket``."""
    bucket_ids = (mix64(keys.astype(np.uint64)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    starts = find_run_starts(bucket_ids[order])
    packs = pack_bytes(
        records.take(order).view(np.uint8),
        np.append(starts, len(records)) * records.itemsize,
    )
    return make_struct_array(
        bucket=bucket_ids[order[starts]].astype(np.int64), pack=packs
    )


def _unpack_buckets(packs: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return unpack_bytes(packs["pack"])[0].view(dtype)


def _find_hot_triggers(
    documents: DataFrame, parser: PrefixFreeParser, buckets: int
) -> list[int]:
    """Return the triggers whose phrases fill more than a quarter of an average bucket in a sample."""
    sample = documents.sample(HOT_SAMPLE, seed=0)
    counts = (
        map_slabs(sample, partial(_parse_slab, parser), _PHRASE_SCHEMA)
        .groupBy("trigger")
        .count()
    )
    counts = stage_to_parquet(counts, "triggers")
    total = counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(total / (4 * buckets), HOT_SAMPLE * BLOCK_ENTRIES / 4)
    return [trigger for trigger, _ in counts.filter(col("count") > threshold).collect()]


def _parse_slab(parser: PrefixFreeParser, documents: pa.RecordBatch) -> pa.Array:
    """Parse a slab into entries, each with its first position and occurrence count."""
    data, offsets = unpack_bytes(documents["text"])
    row_ids = documents["row"].to_numpy()
    parsed_pieces = []
    # In periodic text every byte can be a trigger, so a long text is parsed a piece at a time.
    for start in range(0, max(len(data), 1), PIECE_BYTES):
        window_start = max(0, start - parser.depth)
        piece_range = range(start - window_start, start - window_start + PIECE_BYTES)
        window = data[window_start : start + PIECE_BYTES + parser.depth]
        parsed_pieces.append(
            _parse_piece(parser, window, offsets - window_start, row_ids, piece_range)
        )
    return pa.concat_arrays(parsed_pieces)


def _parse_piece(
    parser: PrefixFreeParser,
    data: np.ndarray,
    offsets: np.ndarray,
    row_ids: np.ndarray,
    piece_range: range,
) -> pa.Array:
    """Return the distinct entries of `data` whose triggers start within `piece_range`."""
    phrases = np.array(parser.phrases(data, offsets))
    doc_idx, at, head_sizes, tail_sizes = phrases[
        :, slice(*phrases[1].searchsorted([piece_range.start, piece_range.stop]))
    ]
    triggers = _trigger_fingerprints(parser, data, at)
    entry_hashes = hash_slices(data, at - head_sizes, head_sizes, seed=1) * GOLDEN_GAMMA
    entry_hashes = (
        entry_hashes + hash_slices(data, at + parser.width, tail_sizes, seed=2)
    ).view(np.int64)
    row_ids = row_ids[doc_idx]

    order = np.lexsort((row_ids, entry_hashes, triggers))
    starts = find_run_starts(triggers[order], entry_hashes[order])
    first_idx = order[starts]
    return make_struct_array(
        trigger=triggers[first_idx],
        entry=entry_hashes[first_idx],
        row=row_ids[first_idx],
        at=(at - offsets[doc_idx])[first_idx],
        head=head_sizes[first_idx],
        copies=np.diff(starts, append=len(order)),
    )


def _fetch_entry_context(
    parser: PrefixFreeParser, documents: pa.RecordBatch
) -> pa.Array:
    """Extract the bytes before and after the trigger of each entry that needs sorting."""
    data, offsets = unpack_bytes(documents["text"])
    doc_idx = offsets_to_segment_ids(
        lengths_to_offsets(documents["entries"].value_lengths().fill_null(0).to_numpy())
    )
    at, head_sizes, blocks, repeated = documents["entries"].flatten().flatten()
    trigger_starts = offsets[doc_idx] + at.to_numpy()
    head_sizes = head_sizes.to_numpy()
    tail_sizes = np.minimum(
        offsets[doc_idx + 1] - trigger_starts - parser.width, parser.reach
    )
    return make_struct_array(
        trigger=_trigger_fingerprints(parser, data, trigger_starts),
        block=blocks,
        row=documents["row"].take(doc_idx),
        at=at,
        repeated=repeated,
        head=pack_bytes(
            data[concat_ranges(trigger_starts - head_sizes, head_sizes)],
            lengths_to_offsets(head_sizes),
        ),
        tail=pack_bytes(
            data[concat_ranges(trigger_starts + parser.width, tail_sizes)],
            lengths_to_offsets(tail_sizes),
        ),
    )


def _find_multi_block_runs(
    texts: DataFrame, dictionary: DataFrame, parser: PrefixFreeParser
) -> list[DataFrame]:
    """Return the runs of unique suffixes, as ``row, start, end``, for multi-block triggers."""
    multi_block = dictionary.select(
        "row", F.filter("entries", lambda e: e["block"] > _WHOLE).name("entries")
    )
    multi_block = multi_block.filter(size("entries") > 0)
    if multi_block.isEmpty():
        return []
    entry_lookup = LookupTable(multi_block, ["row"])
    runs = []
    reach = parser.reach
    texts = texts if entry_lookup.is_small else entry_lookup.narrow(texts)
    entries = map_slabs(
        texts.join(entry_lookup.side, "row"),
        partial(_fetch_entry_context, parser),
        _ENTRY_SCHEMA,
    )
    while True:
        resolved = stage_to_parquet(_resolve_blocks(entries, parser, reach), "sorted")
        runs.append(resolved.filter(isnotnull("run")).select("run.*"))
        bands = resolved.filter(isnotnull("band")).select("band.*")
        if bands.isEmpty():
            return runs

        reach = reach // _BANDS
        group_size = col("count")
        oversized = LookupTable(
            bands.groupBy("trigger").count().filter(group_size > BLOCK_ENTRIES),
            ["trigger"],
        )
        salt = pmod(xxhash64("row", "at"), ceil(group_size / BLOCK_ENTRIES))
        block = ifnull(1 + salt, lit(_WHOLE))
        entries = oversized.join(bands, "left").withColumn("block", block).drop("count")
        if not reach:
            # The trigger now covers the whole substring, so an oversized one must be a duplicate.
            entries = entries.filter(col("block") == _WHOLE)


def _resolve_blocks(
    entries: DataFrame, parser: PrefixFreeParser, reach: int
) -> DataFrame:
    return per_groups(
        entries,
        ["trigger", "block"],
        partial(_resolve_entries, parser, reach),
        _SORT_RESULT_SCHEMA,
    )


def _resolve_entries(
    parser: PrefixFreeParser, reach: int, entries: pa.RecordBatch
) -> pa.Array:
    """Return each unique suffix ``run`` of single-block triggers and each ``band`` of the rest."""
    is_single_block = entries["block"].to_numpy() == _WHOLE
    runs = _find_unique_suffix_runs(parser, reach, entries.filter(is_single_block))
    bands = _split_into_bands(reach, entries.filter(~is_single_block))
    return make_struct_array(
        run=pa.concat_arrays([runs, pa.nulls(len(bands), runs.type)]),
        band=pa.concat_arrays([pa.nulls(len(runs), bands.type), bands]),
    )


def _find_unique_suffix_runs(
    parser: PrefixFreeParser, reach: int, entries: pa.RecordBatch
) -> pa.Array:
    """Sort the suffixes of single-block triggers and return the runs of those that occur once."""
    triggers, row_ids, at = (
        entries[name].to_numpy() for name in ("trigger", "row", "at")
    )
    weights = 1 + np.asarray(entries["repeated"])
    ranks = parser.suffix_ranks(triggers, entries["head"], entries["tail"], reach)
    is_unique = np.zeros(ranks.shape, bool)
    for bytes_before, row_ranks in enumerate(ranks):
        valid_idx = np.flatnonzero(row_ranks >= 0)
        order = valid_idx[np.argsort(row_ranks[valid_idx])]
        starts = find_run_starts(row_ranks[order])
        is_unique[bytes_before, order[starts]] = (
            np.add.reduceat(weights[order], starts) == 1
        )

    entry_idx, edges = np.nonzero(
        np.diff(is_unique.T, axis=1, prepend=False, append=False)
    )
    entry_idx, ends = entry_idx[::2], at[entry_idx[::2]] + 1
    return make_struct_array(
        row=row_ids[entry_idx], start=ends - edges[1::2], end=ends - edges[::2]
    )


def _split_into_bands(reach: int, entries: pa.RecordBatch) -> pa.Array:
    """Split `entries` into distinct bands, returned as entries with reach ``reach // _BANDS``."""
    (heads, head_offsets), (tails, tail_offsets) = unpack_bytes(
        entries["head"]
    ), unpack_bytes(entries["tail"])
    band_size = reach // _BANDS + 1
    max_before = np.diff(head_offsets)
    min_before = reach - np.diff(tail_offsets)
    band_counts = max_before // band_size - min_before // band_size + 1
    entry_idx = offsets_to_segment_ids(lengths_to_offsets(band_counts))
    # Number of bytes added to each side of the trigger. A negative value zero-pads the tail.
    bytes_before = concat_ranges(min_before // band_size, band_counts) * band_size
    bytes_after = reach - bytes_before - (band_size - 1)
    head_sizes = np.minimum(max_before[entry_idx] - bytes_before, band_size - 1)
    tail_sizes = reach - np.maximum(min_before[entry_idx], bytes_before) - bytes_after
    head_ends = head_offsets[entry_idx + 1]
    tail_starts = tail_offsets[entry_idx]
    parent_triggers = entries["trigger"].to_numpy().view(np.uint64)[entry_idx]

    def compute_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_hashes = mix64(
            parent_triggers ^ hash_slices(heads, head_ends - left, left, seed=1)
        )
        return (
            left_hashes + hash_slices(tails, tail_starts, right.clip(0), seed=2)
        ).view(np.int64)

    triggers = compute_fingerprints(bytes_before, bytes_after)
    content_hashes = compute_fingerprints(
        bytes_before + head_sizes, bytes_after + tail_sizes
    )
    order = np.lexsort((content_hashes, triggers))
    starts = find_run_starts(triggers[order], content_hashes[order])
    copies = np.add.reduceat(
        1 + np.asarray(entries["repeated"])[entry_idx[order]], starts
    )
    first_idx = order[starts]
    head_sizes = head_sizes[first_idx]
    tail_sizes = tail_sizes[first_idx]
    head_idx = concat_ranges(
        (head_ends - bytes_before)[first_idx] - head_sizes, head_sizes
    )
    tail_idx = concat_ranges(bytes_after[first_idx], tail_sizes)
    tail_idx = np.where(
        tail_idx < 0, len(tails), tail_idx + tail_starts[first_idx].repeat(tail_sizes)
    )
    return make_struct_array(
        trigger=triggers[first_idx],
        row=entries["row"].take(entry_idx[first_idx]),
        at=entries["at"].to_numpy()[entry_idx[first_idx]] - bytes_before[first_idx],
        repeated=copies > 1,
        head=pack_bytes(heads[head_idx], lengths_to_offsets(head_sizes)),
        tail=pack_bytes(
            np.append(tails, np.uint8(0))[tail_idx], lengths_to_offsets(tail_sizes)
        ),
    )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Sort non-overlapping `spans` and merge the adjacent ones."""
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return zip_with(array_except(starts, ends), array_except(ends, starts), _span)


def _find_repeated_spans(unique_starts: Column, n_bytes: Column, length: int) -> Column:
    """Return the maximal ``spans`` covered by substrings that start outside `unique_starts`."""
    gap_starts = array_prepend(sort_array(unique_starts["end"]), 0)
    gap_ends = array_append(sort_array(unique_starts["start"]), n_bytes - length + 1)
    repeated_starts = F.filter(
        zip_with(gap_starts, gap_ends, _span), lambda gap: gap["start"] < gap["end"]
    )
    return _expand_to_byte_spans(repeated_starts, length).alias("spans")


def _expand_to_byte_spans(repeated_starts: Column, length: int) -> Column:
    """Expand sorted ranges of start offsets to byte spans, merging overlapping or adjacent ones."""
    ends = transform(repeated_starts["end"], lambda end: end + length - 1)
    gaps = zip_with(array_prepend(ends, lit(None)), repeated_starts["start"], _span)
    gaps = F.filter(gaps, lambda gap: ifnull(gap["start"] < gap["end"], lit(True)))
    return zip_with(array_compact(gaps["end"]), array_compact(gaps["start"]), _span)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _trigger_fingerprints(
    parser: PrefixFreeParser, data: np.ndarray, at: np.ndarray
) -> np.ndarray:
    return hash_slices(data, at, np.full(len(at), parser.width)).view(np.int64)
