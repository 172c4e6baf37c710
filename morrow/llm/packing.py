"""Pack token ids into training sequences using best-fit-decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length, and no tokens are dropped. Chunks are
hash-partitioned into groups of roughly equal size in one shuffle, and each group is packed
independently. The output therefore depends only on the rows, not on their order or file layout.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, xxhash64

from morrow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_bytes,
    pack_lists,
    make_struct_array,
    find_run_starts,
    unpack_bytes,
    unpack_lists,
)
from morrow.llm.batches import limit_arrow_batch_size, map_slabs
from morrow.llm.bpe import Tokenizer
from morrow.llm.corpus import text_or_empty
from morrow.session import broadcast
from morrow.sources.tables import write_parquet

_PIECE_SCHEMA = "doc_id bigint, doc_offset bigint, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)
_IDS_PER_GROUP = 2**32
# Keep this small, because each task sorts its groups before packing them.
_GROUPS_PER_TASK = 4


@dataclass(frozen=True)
class SequenceLayout:
    """Layout configuration for packed sequences.

    Attributes:
        end_id: EOS token id, appended to every document and also used for padding.
        length: Sequence length in tokens.
        id_bytes: Bytes per stored id, 2 or 4.
        group_documents: Approximate number of documents packed together. Larger groups reduce
            padding but use more memory.
    """

    end_id: int
    length: int = 2048
    id_bytes: int = 2
    group_documents: int = 1024

    def __post_init__(self):
        if self.id_bytes not in (2, 4) or min(self.length, self.group_documents) < 1:
            raise ValueError("id_bytes must be 2 or 4, and the sizes positive")
        if (
            not 0 <= self.end_id < 256**self.id_bytes
            or self.length > 256**self.id_bytes
        ):
            raise ValueError("the end id and all positions must fit into id_bytes")

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Decode binary ``input_ids`` or ``position_ids`` to a matrix with one row per sequence."""
        return unpack_bytes(column)[0].view(self.dtype).reshape(-1, self.length)


def pack_sequences(tokenized_df: DataFrame, layout: SequenceLayout) -> DataFrame:
    """Pack rows of ``doc_id`` and ``token_ids``; a *segment* is a document or a chunk of one.

    Returns one row per sequence:

    - ``sequence_id``, unique but not consecutive, and ``n_tokens``, the length without padding;
    - ``input_ids`` and ``position_ids``, each `length` little-endian unsigned integers; positions
      reset to 0 at the start of every segment and are 0 for padding;
    - ``cu_seqlens``, the cumulative segment lengths, starting at 0;
    - ``doc_ids`` and ``doc_offsets``, each segment's source document and start offset within it.

    Null and empty lists become a single EOS token. Null and duplicate document ids are packed like
    any other. A token id that does not fit in `id_bytes` raises an error. Chunks of equal length
    are ordered by document id (nulls first), then by offset and token ids.

    `tokenized_df` is counted first, so it should be cheap to scan without its token ids.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                _split_documents(*batch.columns, layout)
            )

    documents = tokenized_df.select(col("doc_id").cast("bigint"), "token_ids")
    return _pack_pieces(
        documents.mapInArrow(split_batches, _PIECE_SCHEMA), tokenized_df.count(), layout
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, layout: SequenceLayout
) -> DataFrame:
    """Fuse `encode_documents` and `pack_sequences` to use one Python worker instead of two."""
    broadcast_tokenizer = broadcast(docs.sparkSession, tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.Array:
        return _split_documents(
            batch["doc_id"], broadcast_tokenizer.value.encode(batch["text"]), layout
        )

    text = make_valid_utf8(text_or_empty()).alias("text")
    chunks = map_slabs(
        docs.select(col("doc_id").cast("bigint"), text),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )
    return _pack_pieces(chunks, docs.count(), layout)


def write_sequences(
    tokenized_df: DataFrame, layout: SequenceLayout, output_path: str
) -> DataFrame:
    """Write the result of `pack_sequences` to a new Parquet directory and return it."""
    return write_parquet(pack_sequences(tokenized_df, layout), output_path)


class CapacityTree:
    """A max segment tree that indexes open bins by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as (id, remaining capacity), or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        largest = remaining if self._bins[remaining] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within that bin. Sizes must be positive."""
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    tree, num_bins = CapacityTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, remaining = tree.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - remaining
        tree.put(bin_id, remaining - size)
    return bins, offsets


def _split_documents(
    doc_ids: pa.Array, token_ids: pa.Array, layout: SequenceLayout
) -> pa.Array:
    """Append EOS to each document and split it into sequence-length chunks and any remainder."""
    ids, token_offsets = unpack_lists(token_ids)
    if ids.min(initial=0) < 0 or ids.max(initial=0) > np.iinfo(layout.dtype).max:
        raise ValueError(f"some token ids do not fit into {layout.id_bytes} bytes")
    ids = np.insert(ids.astype(layout.dtype), token_offsets[1:], layout.end_id)
    lengths = np.diff(token_offsets) + 1

    chunk_offsets = lengths_to_offsets(-(-lengths // layout.length))
    doc_indices = offsets_to_segment_ids(chunk_offsets)
    doc_offsets = (
        np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    ) * layout.length
    sizes = np.minimum(lengths[doc_indices] - doc_offsets, layout.length)
    chunks = pack_bytes(ids.view(np.uint8), lengths_to_offsets(sizes) * layout.id_bytes)
    return make_struct_array(
        doc_id=doc_ids.take(doc_indices), doc_offset=doc_offsets, ids=chunks
    )


def _pack_pieces(
    chunks: DataFrame, num_documents: int, layout: SequenceLayout
) -> DataFrame:
    """Hash-partition `chunks` into groups and pack each group in windows of bounded size.

    Partial chunks sort first within a group, and each document has at most one. They all fit in the
    first window unless a row is heavily duplicated. Full-length chunks fill a sequence on their own.
    """
    limit_arrow_batch_size(chunks.sparkSession)

    def pack_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for window in _iter_group_windows(batches, 2 * layout.group_documents):
            next_id = max(next_id, window["group"][0].as_py() * _IDS_PER_GROUP)
            sequences = _pack_window(window, next_id, layout)
            next_id += len(sequences)
            yield sequences

    num_groups = max(1, -(-num_documents // layout.group_documents))
    partitioned = chunks.withColumn(
        "group", pmod(xxhash64(*chunks.columns), lit(num_groups))
    )
    partitioned = partitioned.repartition(-(-num_groups // _GROUPS_PER_TASK), "group")
    partitioned = partitioned.sortWithinPartitions(
        "group", F.length("ids"), *chunks.columns
    )
    return partitioned.mapInArrow(pack_groups, _SEQUENCE_SCHEMA)


def _iter_group_windows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each group in windows of up to `max_rows` rows, regardless of batch boundaries."""
    buffer, remaining = [], max_rows
    for batch in batches:
        for start, stop in pairwise(
            [*find_run_starts(batch["group"].to_numpy()), len(batch)]
        ):
            while start < stop:
                if buffer and (
                    not remaining or buffer[0]["group"][0] != batch["group"][start]
                ):
                    yield pa.concat_batches(buffer)
                    buffer, remaining = [], max_rows
                buffer.append(batch[start : min(stop, start + remaining)])
                start = start + len(buffer[-1])
                remaining = remaining - len(buffer[-1])
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_window(
    chunks: pa.RecordBatch, first_id: int, layout: SequenceLayout
) -> pa.RecordBatch:
    data, source_offsets = unpack_bytes(chunks["ids"])
    ids = data.view(layout.dtype)
    source_offsets = source_offsets // layout.id_bytes
    sizes = np.diff(source_offsets)
    bins, offsets = best_fit_decreasing(sizes, layout.length)

    num_sequences = bins.max() + 1
    input_ids = np.full(num_sequences * layout.length, layout.end_id, layout.dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(layout.length)
    target_offsets = bins * layout.length + offsets
    for target, source, size in np.column_stack(
        [target_offsets, source_offsets[:-1], sizes]
    ).tolist():
        input_ids[target : target + size] = ids[source : source + size]
        position_ids[target : target + size] = positions[:size]

    order = np.lexsort((offsets, bins))
    bin_indices = np.arange(num_sequences + 1)
    segment_offsets = np.searchsorted(bins[order], bin_indices)
    segment_ends = (offsets + sizes)[order].astype(np.int32)
    row_offsets = bin_indices * layout.length * layout.id_bytes
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(num_sequences),
            "n_tokens": segment_ends[segment_offsets[1:] - 1],
            "input_ids": pack_bytes(input_ids.view(np.uint8), row_offsets),
            "position_ids": pack_bytes(position_ids.view(np.uint8), row_offsets),
            "cu_seqlens": pack_lists(
                np.insert(segment_ends, segment_offsets[:-1], 0),
                segment_offsets + bin_indices,
            ),
            "doc_ids": pack_lists(chunks["doc_id"].take(order), segment_offsets),
            "doc_offsets": pack_lists(
                chunks["doc_offset"].take(order), segment_offsets
            ),
        }
    )
