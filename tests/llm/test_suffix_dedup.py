import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrow.llm import queries, suffix_dedup
from morrow.llm.prefix_free import PrefixFreeParser
from morrow.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    assign_doc_ids,
    odd_rows,
    generate_text,
    collect_sorted_tuples,
)


def test_sample_corpus_matches_brute_force(spark, study_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            brute_force.sha256(deduplicated),
        )
        for doc_id, size, spans, deduplicated in brute_force.find_repeated_spans(
            sample_rows
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, study_dir)
    ) == sort_rows(expected)


def test_edge_case_rows_and_repeated_span_boundaries(spark):
    digits = "".join(f"{n:03}" for n in range(1000))
    texts = [
        *(digits[:200], f"<{digits[:200]}>"),
        *(f"a{digits[300:499]}b", f"c{digits[300:499]}d"),
        *(digits[600:700], digits[700:800], digits[600:800]),
        f"{digits[900:1100]} and again {digits[900:1100]}",
        *(digits[1200:1600], digits[1200:1400], digits[1400:1600]),
        *("z" * 200, "y" * 201, "ab" * 3000, "é" * 150 + "è"),
    ]
    rows = [*odd_rows(), *enumerate(texts, 100)]
    assert collect_sorted_tuples(
        remove_repeated_substrings(documents(spark, rows))
    ) == brute_force.find_repeated_spans(rows)


@pytest.mark.parametrize("hot_sample", [0.0, 1.0])
def test_skewed_triggers_are_split_and_merged(
    spark, monkeypatch, many_partitions, hot_sample
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_ENTRIES", 5)
    monkeypatch.setattr(suffix_dedup, "HOT_SAMPLE", hot_sample)
    passage = generate_text("passage", 12)
    base_text = generate_text("base", 40)
    texts = [
        f"{generate_text(n % 50, 2)} {passage} {generate_text(-n, 2)}"
        for n in range(120)
    ]
    rows = assign_doc_ids(
        texts + [replace_random_words(base_text, n, 6) for n in range(30)]
    )
    assert collect_sorted_tuples(
        remove_repeated_substrings(documents(spark, rows), 61)
    ) == brute_force.find_repeated_spans(rows, 61)


def test_frequent_passage_does_not_emit_one_row_per_byte(spark, monkeypatch):
    per_groups = suffix_dedup.per_groups
    row_counts = []

    def per_groups_spy(*args):
        row_counts.append(per_groups(*args).count())
        return per_groups(*args)

    monkeypatch.setattr(suffix_dedup, "BLOCK_ENTRIES", 20)
    monkeypatch.setattr(suffix_dedup, "per_groups", per_groups_spy)
    rng = np.random.default_rng(0)
    passage = rng.bytes(110).hex()
    rows = assign_doc_ids(
        [rng.bytes(100).hex() + passage + rng.bytes(100).hex() for _ in range(600)]
    )
    assert collect_sorted_tuples(
        remove_repeated_substrings(documents(spark, rows))
    ) == brute_force.find_repeated_spans(rows)
    assert sum(row_counts) < 50 * len(rows)


def test_phrases_are_shuffled_in_batches_and_bucket_count_scales_with_input(
    spark, monkeypatch
):
    per_groups = suffix_dedup.per_groups
    shuffle_inputs = []
    monkeypatch.setattr(suffix_dedup, "BUCKET_PHRASES", 500)
    monkeypatch.setattr(
        suffix_dedup,
        "per_groups",
        lambda *args: shuffle_inputs.append(args[0]) or per_groups(*args),
    )
    rng = np.random.default_rng(0)
    rows = assign_doc_ids([rng.bytes(4000).hex() for _ in range(100)])
    assert collect_sorted_tuples(
        remove_repeated_substrings(documents(spark, rows))
    ) == brute_force.find_repeated_spans(rows)
    batches = shuffle_inputs[0].toPandas()
    phrase_counts = batches["pack"].map(len) / suffix_dedup._PHRASE_DTYPE.itemsize
    assert (
        phrase_counts.mean() > 5
        and phrase_counts.groupby(batches["bucket"]).sum().max() < 750
    )


def test_long_single_byte_run_is_parsed_in_bounded_memory():
    parser, size = PrefixFreeParser(200), 6 * 2**20
    batch = pa.record_batch({"row": [0], "text": [" " * size]})
    tracemalloc.start()
    entries = suffix_dedup._parse_slab(parser, batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        entries.field("copies").sum().as_py() == size - 199 and peak_bytes < 250 * 2**20
    )


def test_empty_table(spark):
    assert collect_sorted_tuples(remove_repeated_substrings(documents(spark, []))) == []


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"abcabc", b"x" * 19, b"0123456789"]), max_size=40
    )
)
def test_every_suffix_gets_one_rank_and_equal_ranks_mean_equal_strings(parts):
    text = b"".join(parts)
    parser = PrefixFreeParser(20)
    _, offsets, head_lengths, tail_lengths = parser.phrases(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    ranks = parser.suffix_ranks(
        np.array(
            [text.index(text[pos : pos + parser.width]) for pos in offsets], np.int64
        ),
        pa.array(
            [text[pos - length : pos] for pos, length in zip(offsets, head_lengths)],
            pa.binary(),
        ),
        pa.array(
            [
                text[pos + parser.width :][:length]
                for pos, length in zip(offsets, tail_lengths)
            ],
            pa.binary(),
        ),
    )
    ranked = [
        (offsets[n] - shift, (shift, ranks[shift, n]))
        for shift, n in np.argwhere(ranks >= 0)
    ]
    assert sorted(start for start, _ in ranked) == list(range(len(text) - 19))
    pairs = {(text[start : start + 20], rank) for start, rank in ranked}
    assert (
        len(pairs)
        == len({substring for substring, _ in pairs})
        == len({rank for _, rank in pairs})
    )
