"""Test that incremental refreshes match a full rebuild and write only changed data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, sequence
from morrow.plans import refresh
from morrow.plans.prepare import Preparation
from morrow.queries import uploads_sql
from morrow.sources.tables import read_observations, read_table
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_sorted_tuples

PARAMETRIZE_JOBS = pytest.mark.parametrize(
    ("job", "rebuild"),
    [
        (refresh.refresh_log, uploads_sql.MERGE_LATE_UPLOADS),
        (refresh.refresh_daily_values, uploads_sql.DAILY_VALUES_UPSERT),
        (refresh.refresh_features, uploads_sql.SUPERVISED_FEATURES_REFRESH),
    ],
    ids=["log", "daily values", "features"],
)
AFFECTED_IDS = {None, "ann", "leaves", "moves", "new", "once", "passes through", "åsa"}


@pytest.fixture
def log(spark, awkward_dir):
    return read_observations(spark, awkward_dir)


@pytest.fixture
def uploads(spark, awkward_dir):
    return read_table(spark, awkward_dir, "late_uploads")


def read_upserted_ids(spark, output):
    return {row.id for row in spark.read.parquet(f"{output}/change_*").collect()}


@PARAMETRIZE_JOBS
def test_refresh_is_resumable_and_idempotent(
    spark, log, uploads, awkward_dir, output, job, rebuild
):
    first_batch_df = uploads.filter("batch_no = 1")
    job(log, first_batch_df, output)
    job(log, uploads, output)
    files = set(Path(output).rglob("*"))
    for replayed_df in (first_batch_df, uploads):
        assert_same_rows(job(log, replayed_df, output), run_sql(rebuild, awkward_dir))
    assert set(Path(output).rglob("*")) == files
    assert read_upserted_ids(spark, output) <= AFFECTED_IDS


@PARAMETRIZE_JOBS
def test_partial_or_out_of_order_batches_require_replay(
    log, uploads, awkward_dir, output, job, rebuild
):
    job(
        log, uploads.filter("batch_no > 2 OR (batch_no = 1 AND row_no % 2 = 0)"), output
    )
    with pytest.raises(ValueError, match="needed again"):
        job(log, uploads.filter("batch_no <= 2"), output)
    assert_same_rows(job(log, uploads, output), run_sql(rebuild, awkward_dir))


def test_each_backlog_batch_is_committed_separately(spark, log, output):
    batch_numbers = explode(sequence(lit(1), lit(20)))
    uploads_df = log.filter("row_no = 3").withColumn("batch_no", batch_numbers)
    refreshed_df = refresh.refresh_log(log, uploads_df, output)
    assert len(list(Path(output).glob("change_*"))) == 20
    assert collect_sorted_tuples(
        refreshed_df.dropna(subset="batch_no"), "row_no", "batch_no"
    ) == [(3, 20)]


def test_unaffected_ids_are_not_recomputed(
    log, uploads, output, no_broadcasts, monkeypatch
):
    input_dfs = []
    original_supervised_table = refresh.supervised_table
    monkeypatch.setattr(
        refresh,
        "supervised_table",
        lambda df, config: input_dfs.append(df)
        or original_supervised_table(df, config),
    )
    refresh.refresh_features(log, uploads, output)
    all_ids, recomputed_ids = (
        {row.id for row in df.select("id").collect()} for df in input_dfs
    )
    assert recomputed_ids and recomputed_ids <= AFFECTED_IDS and all_ids - AFFECTED_IDS


def test_refresh_features_rejects_imputation_across_ids(log, uploads, output):
    with pytest.raises(ValueError, match="rebuild instead"):
        refresh.refresh_features(log, uploads, output, Preparation(across_ids=True))
