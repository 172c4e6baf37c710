"""Test that streaming output matches the batch result regardless of micro-batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from morrow.operators.features import feature_names
from morrow.operators.impute import Technique
from morrow.operators.splits import split_latest_and_history
from morrow.plans.prepare import (
    SEQUENTIAL_VALUES,
    Preparation,
    build_prepared_sets,
    supervised_table,
)
from morrow.sources.keyed_table import KeyedTable
from morrow.sources.tables import SCHEMAS, read_table
from morrow.streaming import aggregates
from morrow.streaming.latest_features import LatestFeatures
from morrow.streaming.runner import read_file_stream
from tests.compare import assert_same_rows


def compute_batch_result(job, input_df):
    if isinstance(job, aggregates.StreamingAggregate):
        return job.aggregate(input_df)
    latest_df, _ = split_latest_and_history(
        supervised_table(input_df, Preparation(technique=Technique.CAUSAL))
    )
    return latest_df.select(job.read().columns)


def crash_after_upsert(monkeypatch):
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise RuntimeError("stopped before the progress was recorded")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_crash)


@pytest.mark.parametrize(
    ("make_job", "table"),
    [
        (aggregates.live_panel, "observations"),
        (aggregates.live_variable_summary, "observations"),
        (aggregates.live_daily_error, "scored_days"),
        (LatestFeatures, "observations"),
    ],
)
def test_out_of_order_stream_matches_batch_after_crash(
    spark, awkward_dir, tmp_path, output, make_job, table
):
    job = make_job(spark, output)
    input_df = read_table(spark, awkward_dir, table)
    deliver_with_a_crash(job, input_df, tmp_path, table)
    assert_same_rows(job.read(), compute_batch_result(job, input_df))


def deliver_with_a_crash(job, input_df, tmp_path, table):
    first_df, second_df, third_df = input_df.randomSplit([1.0] * 3, seed=0)

    def append_and_process(batch_df):
        batch_df.write.parquet(f"{tmp_path}/inbox", "append")
        job.start(
            read_file_stream(job.spark, f"{tmp_path}/inbox", SCHEMAS[table])
        ).awaitTermination()

    append_and_process(first_df)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        crash_after_upsert(monkeypatch)
        append_and_process(second_df)
    append_and_process(third_df)
