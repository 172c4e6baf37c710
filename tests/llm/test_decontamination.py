import pyarrow.parquet as pq
import pytest

from morrow.llm import decontamination, queries, words
from morrow.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from morrow.sources.small import from_records
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    sort_rows,
    odd_rows,
    generate_text,
    collect_sorted_tuples,
)

QUESTION = (
    "Which of the following is the largest moon of the planet with the widest rings?"
)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "the planet with the widest rings is also the least dense one"),
    (2, "Yes, indeed"),
    (3, "?!"),
    (4, None),
    (None, "nameless item"),
    (5, generate_text("twice", 30)),
]
OVERLAPPING_DOCS = [
    (
        20,
        f"Quiz: {QUESTION.upper().replace(' ', ' -- ')} is also the least dense one. Done",
    ),
    (21, "yes indeed yes INDEED, né? A nameless item; yes"),
    (22, "indeed which of the following is the largest moon of"),
    (23, "the planet"),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    records = [{"item_id": item_id, "text": text} for item_id, text in items]
    return from_records(spark, records, "item_id bigint, text string")


def counts(result_df):
    return collect_sorted_tuples(result_df, "doc_id", "n_words", "n_hit", "item_ids")


def test_sample_corpus_matches_brute_force(spark, study_dir, sample_rows):
    items = zip(*pq.read_table(f"{study_dir}/benchmark.parquet").to_pydict().values())
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.contamination(
            sample_rows, list(items)
        )
    ]
    result_df = queries.benchmark_contamination(spark, study_dir)
    assert collect_sorted_tuples(result_df.drop("spans")) == sort_rows(expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 1500])
def test_handles_edge_cases_in_single_or_multiple_passes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rows = odd_rows() + OVERLAPPING_DOCS
    result_df = find_contamination(documents(spark, rows), create_benchmark_df(spark))
    assert counts(result_df) == brute_force.contamination(rows, BENCHMARK_ITEMS)
    expected_spans = [{"start": 0, "end": 21}, {"start": 30, "end": 43}]
    assert collect_sorted_tuples(result_df.filter("doc_id = 21"), "spans") == [
        (expected_spans,)
    ]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        words, "hash_slices", lambda data, starts, lengths: lengths.astype("u8")
    )
    monkeypatch.setattr(words.hash_slices, "__module__", words.__name__)
    rows = [*OVERLAPPING_DOCS, (24, "not really")]
    result_df = find_contamination(
        documents(spark, rows, partitions=1), create_benchmark_df(spark)
    )
    assert counts(result_df) == brute_force.contamination(rows, BENCHMARK_ITEMS)


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [*OVERLAPPING_DOCS[2:], (None, None), (1, ""), (1, "")]
    docs_df = documents(spark, OVERLAPPING_DOCS[:2] + clean_rows)
    assert_documents_retained(
        drop_contaminated(docs_df, create_benchmark_df(spark)), clean_rows
    )
    decontaminated_rows = [(20, "Quiz: . Done"), (21, ", né? A ; yes")]
    assert_documents_retained(
        remove_contaminated_spans(docs_df, create_benchmark_df(spark)),
        decontaminated_rows + clean_rows,
    )


def test_empty_tables(spark):
    assert (
        counts(find_contamination(documents(spark, []), create_benchmark_df(spark)))
        == []
    )
    assert_documents_retained(
        drop_contaminated(
            documents(spark, OVERLAPPING_DOCS), create_benchmark_df(spark, [])
        ),
        OVERLAPPING_DOCS,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 150])
def test_supports_string_item_ids(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    items = [
        ("quiz/9", "red fox"),
        ("quiz/10", "Red fox"),
        ("exam/1", "blue jay"),
        (None, "owl"),
    ]
    records = [{"item_id": item_id, "text": text} for item_id, text in items]
    benchmark_df = from_records(spark, records, "item_id string, text string")
    docs_df = documents(
        spark, [(1, "A red fox, a blue jay."), (2, "An owl."), (3, None)]
    )
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df), "doc_id", "n_hit", "item_ids"
    ) == [
        (1, 4, ["exam/1", "quiz/10", "quiz/9"]),
        (2, 1, []),
        (3, 0, []),
    ]
