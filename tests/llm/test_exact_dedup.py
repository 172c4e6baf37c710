import pytest
from pyspark.sql.functions import left, lit

from morrow.llm import exact_dedup, queries
from morrow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from morrow.llm.queries_sql import EXACT_DUPLICATES
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    assign_doc_ids,
    odd_rows,
    collect_sorted_tuples,
)


def test_sample_corpus_matches_sql(spark, study_dir):
    result_df = queries.exact_duplicates(spark, study_dir)
    assert_same_rows(result_df, run_sql(EXACT_DUPLICATES, study_dir))


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_handles_edge_cases_and_hot_key_across_merge_rounds(spark, keep, choose):
    hot_key_rows = [(100 + n, "Same" if n % 3 else "sAME") for n in range(90)]
    rows = [*odd_rows(), *hot_key_rows, (7, "É"), (8, "é")]
    result_df = find_exact_duplicates(
        documents(spark, rows, partitions=7), keep, fan_in=2
    )
    assert collect_sorted_tuples(result_df) == brute_force.copies(rows, choose)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (None, "a"), (None, "b"), (3, None), (4, "")]
    assert_documents_retained(
        drop_exact_duplicates(documents(spark, rows), "largest"),
        [(2, "A"), (None, "b"), (4, "")],
    )


def test_empty_table(spark):
    assert collect_sorted_tuples(find_exact_duplicates(documents(spark, []))) == []


def test_runs_are_sort_merged_in_logarithmic_rounds(spark):
    entries_df = spark.range(64).selectExpr(
        "id AS run",
        "id % 2 AS digest",
        "id % 2 AS witness",
        "struct(id) AS first",
        "1 AS size",
    )
    merged_df = merge_runs(entries_df, runs=64, fan_in=4)
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3 and "HashAggregate" not in plan
    assert collect_sorted_tuples(merged_df, "digest", "first.id", "size") == [
        (0, 0, 32),
        (1, 1, 32),
    ]


def test_raises_on_digest_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: left(text, lit(1)).cast("binary")
    )
    with pytest.raises(Exception, match="same digest"):
        find_exact_duplicates(documents(spark, assign_doc_ids(["one", "other"])))
