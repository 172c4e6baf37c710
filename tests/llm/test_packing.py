from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, lit

from morrow.llm import queries
from morrow.llm.bpe import encode_documents
from morrow.llm.packing import (
    SequenceLayout,
    best_fit_decreasing,
    pack_documents,
    pack_sequences,
    write_sequences,
)
from morrow.sources.small import from_records
from tests.llm.corpora import documents, odd_rows, collect_sorted_tuples


def collect_segments(sequences_df, layout: SequenceLayout) -> Counter:
    """Validate each sequence's layout and count segments by ``(doc_id, offset, token_ids)``."""
    table = sequences_df.toArrow()
    segment_counts = Counter()
    assert len(table["sequence_id"].unique()) == len(table)
    matrices = (
        layout.matrix(table[name].combine_chunks())
        for name in ("input_ids", "position_ids")
    )
    for row, token_ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        n_tokens = row["n_tokens"]
        assert (
            row["cu_seqlens"][0] == 0
            and row["cu_seqlens"][-1] == n_tokens <= layout.length
        )
        assert (token_ids[n_tokens:] == layout.end_id).all() and not positions[
            n_tokens:
        ].any()
        segments = zip(
            pairwise(row["cu_seqlens"]), row["doc_ids"], row["doc_offsets"], strict=True
        )
        for (start, stop), doc_id, offset in segments:
            assert positions[start:stop].tolist() == list(range(stop - start))
            segment_counts[doc_id, offset, tuple(token_ids[start:stop].tolist())] += 1
    return segment_counts


def compute_expected_segments(rows, layout: SequenceLayout) -> Counter:
    rows_with_eos = [
        (doc_id, (*(token_ids or ()), layout.end_id)) for doc_id, token_ids in rows
    ]
    return Counter(
        (doc_id, offset, token_ids[offset : offset + layout.length])
        for doc_id, token_ids in rows_with_eos
        for offset in range(0, len(token_ids), layout.length)
    )


def create_tokenized_df(spark, rows):
    records = [{"doc_id": doc_id, "token_ids": token_ids} for doc_id, token_ids in rows]
    df = from_records(spark, records, "doc_id bigint, token_ids array<int>")
    return df.withColumns({"n_tokens": lit("clash"), "sequence_id": lit("clash")})


def test_sample_corpus_is_packed_losslessly_with_minimal_padding(
    spark, study_dir, sample_rows, library_encoding
):
    layout = SequenceLayout(end_id=library_encoding.n_vocab)
    sequences_df = queries.packed_sequences(spark, study_dir)
    rows = [
        (doc_id, library_encoding.encode_ordinary(text)) for doc_id, text in sample_rows
    ]
    assert collect_segments(sequences_df, layout) == compute_expected_segments(
        rows, layout
    )
    assert sequences_df.agg(avg("n_tokens")).first()[0] > 0.99 * layout.length


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_edge_case_rows_are_split_losslessly(spark, output, id_bytes):
    layout = SequenceLayout(
        end_id=65535, length=8, id_bytes=id_bytes, group_documents=3
    )
    rows = [
        (1, None),
        (2, []),
        (None, [5]),
        (3, [1, 2]),
        (3, [1, 2]),
        (4, [0] * 7),
        (5, [0] * 8),
    ]
    rows.append((6, list(range(50_000))))
    sequences_df = write_sequences(create_tokenized_df(spark, rows), layout, output)
    assert collect_segments(sequences_df, layout) == compute_expected_segments(
        rows, layout
    )


def test_packing_is_independent_of_row_order_partitioning_and_batch_size(
    spark, configure
):
    layout = SequenceLayout(end_id=0, length=32, group_documents=20)
    rows = [(n if n % 9 else None, [n] * (n * 7 % 75)) for n in range(400)] + [
        (7, [1, 2, 3])
    ] * 200
    baseline_df = pack_sequences(create_tokenized_df(spark, rows).coalesce(1), layout)
    assert collect_segments(baseline_df, layout) == compute_expected_segments(
        rows, layout
    )
    expected = collect_sorted_tuples(baseline_df)

    configure("spark.sql.execution.arrow.maxBytesPerBatch", "500")
    assert (
        collect_sorted_tuples(
            pack_sequences(
                create_tokenized_df(spark, rows[::-1]).repartition(64), layout
            )
        )
        == expected
    )


def test_equal_length_segments_are_ordered_by_doc_id(spark):
    rows = [(doc_id, [1, 1, 1]) for doc_id in (4, 2, None, 3, 1)]
    sequences_df = pack_sequences(
        create_tokenized_df(spark, rows), SequenceLayout(end_id=0, length=8)
    )
    assert collect_sorted_tuples(sequences_df, "sequence_id", "doc_ids") == [
        (0, [None, 1]),
        (1, [2, 3]),
        (2, [4]),
    ]


def test_pack_documents_matches_encode_then_pack_on_edge_cases(spark, tokenizer):
    docs_df = documents(spark, odd_rows())
    layout = SequenceLayout(end_id=tokenizer.size)
    expected_df = pack_sequences(encode_documents(docs_df, tokenizer), layout)
    assert collect_sorted_tuples(
        pack_documents(docs_df, tokenizer, layout)
    ) == collect_sorted_tuples(expected_df)


def test_empty_table(spark, tokenizer):
    assert pack_documents(
        documents(spark, []), tokenizer, SequenceLayout(end_id=0)
    ).isEmpty()
    assert pack_sequences(
        create_tokenized_df(spark, []), SequenceLayout(end_id=0)
    ).isEmpty()


def test_raises_on_token_id_overflow(spark):
    with pytest.raises(Exception, match="do not fit"):
        pack_sequences(
            create_tokenized_df(spark, [(1, [70_000])]), SequenceLayout(end_id=0)
        ).collect()


@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_decreasing_matches_linear_search(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + size <= 16), default=None
        )
        if best_fit_load is None:
            bin_loads.append(size)
        else:
            bin_loads[bin_loads.index(best_fit_load)] += size
    bins, _ = best_fit_decreasing(np.array(sizes, np.int64), 16)
    assert sorted(np.bincount(bins, sizes)) == sorted(bin_loads)
