import pytest

import corpus_pipeline
from morrow.sources.files import list_directory
from morrow.sources.small import from_records
from morrow.sources.workspace import get_app_checkpoint_dir
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    replace_random_words,
    sort_rows,
    odd_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.test_toxicity import generate_toxic_text, create_labels_df

CLEAN_DOCS = [(n, generate_text(n, 120)) for n in range(100, 200)]
TOXIC_DOCS = [(n, generate_toxic_text(n)) for n in range(200, 230)]


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    labels = [
        *((doc_id, 0) for doc_id, _ in CLEAN_DOCS),
        *((doc_id, 1) for doc_id, _ in TOXIC_DOCS[:-3]),
    ]
    create_labels_df(spark, labels).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_item = {"item_id": 1, "text": generate_text("quiz", 20)}
    benchmark_df = from_records(spark, [benchmark_item], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(
    spark, corpus_dir, output, library_encoding
):
    edge_cases = odd_rows()
    removed_by_stage = {
        "toxicity": TOXIC_DOCS,
        "exact_dedup": [
            (50, CLEAN_DOCS[0][1].replace("k", "K")),
            edge_cases[0],
            edge_cases[4],
            *edge_cases[9:12],
        ],
        "near_dedup": [(300, replace_random_words(CLEAN_DOCS[1][1], 0, 1))],
        "decontamination": [
            (301, f"{generate_text(301, 50)} {generate_text('quiz', 12)}")
        ],
    }
    retained_rows = [*CLEAN_DOCS, *edge_cases[1:4], *edge_cases[5:9], edge_cases[12]]
    rows = retained_rows + [
        row for removed_rows in removed_by_stage.values() for row in removed_rows
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")

    initial_checkpoints = set(list_directory(spark, get_app_checkpoint_dir(spark)))
    tokens_df = corpus_pipeline.run_pipeline(spark, corpus_dir, output)
    new_checkpoints = (
        set(list_directory(spark, get_app_checkpoint_dir(spark))) - initial_checkpoints
    )
    assert all(name.startswith("rdd-") for name in new_checkpoints)
    for stage, removed_rows in removed_by_stage.items():
        for row in removed_rows:
            rows.remove(row)
        assert_documents_retained(spark.read.parquet(f"{output}/{stage}"), rows)
    encoded = [
        (doc_id, library_encoding.encode_ordinary(text or ""), text or "")
        for doc_id, text in retained_rows
    ]
    assert collect_sorted_tuples(tokens_df) == sort_rows(
        (doc_id, ids, len(ids), sha256(text)) for doc_id, ids, text in encoded
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, corpus_dir).isEmpty()
