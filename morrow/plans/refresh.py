"""Incrementally refresh stored tables from late-arriving uploads.

Each job takes the initial log snapshot, all uploads received so far, and the table path. It creates
the table on the first run and applies only pending batches, so it is idempotent and can resume
after an interruption. A batch that has gained rows since it was applied, or that arrives out of
order, is replayed together with all subsequent batches.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    explode,
    isnull,
    lit,
    when,
)

from morrow.operators.joins import LookupTable
from morrow.operators.resample import assign_periods, period_value, sum_readings
from morrow.operators.uploads import apply_uploads, newest_versions, row_versions
from morrow.plans.prepare import TABULAR_VALUES, Preparation, supervised_table
from morrow.sources.files import list_directory, touch_file
from morrow.sources.keyed_table import KeyedTable
from morrow.sources.small import collect_at_most
from morrow.sources.tables import write_parquet
from morrow.sources.workspace import new_folder
from morrow.spec import MOOD_STUDY, PanelSpec

MAX_BATCHES = 100_000
_DAILY_KEY = ["id", "date", "variable"]


def refresh_log(log: DataFrame, uploads: DataFrame, path: str) -> DataFrame:
    """Upsert pending batches into the stored log, in order, and return it."""
    table = KeyedTable(log.sparkSession, path, ["row_no"])
    table.create(
        log.withColumn("batch_no", lit(None).cast(uploads.schema["batch_no"].dataType))
    )
    for batch_no, size in _get_pending_batches(table, uploads).items():
        table.upsert(
            table.version() + 1, newest_versions(uploads.filter(_is_batch(batch_no)))
        )
        _acknowledge_batches(table, {batch_no: size})
    return table.read()


def refresh_daily_values(
    log: DataFrame, uploads: DataFrame, path: str, spec: PanelSpec = MOOD_STUDY
) -> DataFrame:
    """Refresh the stored aggregate per id, date and variable, and return the table.

    Each batch upserts only the groups it affects and deletes those that become empty.
    """
    columns = [*_DAILY_KEY, "row_count", period_value(spec).alias("daily_value")]
    table = KeyedTable(log.sparkSession, path, _DAILY_KEY)
    table.create(sum_readings(assign_periods(log)).select(columns))
    if pending := _get_pending_batches(table, uploads):
        sums = _recompute_affected_sums(
            assign_periods(row_versions(log, uploads)), min(pending)
        )
        sums = write_parquet(sums, new_folder(log.sparkSession, "touched"), "batch_no")
        is_empty = isnull("row_count")
        for batch_no, size in pending.items():
            updates = sums.filter(_is_batch(batch_no)).select(columns)
            table.upsert(
                table.version() + 1, updates.filter(~is_empty), updates.filter(is_empty)
            )
            _acknowledge_batches(table, {batch_no: size})
    return table.read()


def refresh_features(
    log: DataFrame, uploads: DataFrame, path: str, how: Preparation = TABULAR_VALUES
) -> DataFrame:
    """Refresh the stored supervised table and return it.

    One reading can affect any of a person's days, so ids that gain or lose readings are fully
    recomputed, once for all pending batches. Rows for other ids are left unchanged.
    """
    if how.across_ids:
        raise ValueError(
            "filling across ids makes people depend on each other; rebuild instead"
        )
    table = KeyedTable(log.sparkSession, path, ["id"])
    table.create(supervised_table(log, how))
    if pending := _get_pending_batches(table, uploads):
        changed = row_versions(log, uploads).filter(_changed_since_batch(min(pending)))
        affected_ids = LookupTable(changed.select("id").dropna().distinct(), ["id"])
        affected_log = apply_uploads(affected_ids.narrow(log), uploads).filter(
            isnull("batch_no")
        )
        affected_log = affected_log.unionByName(
            affected_ids.narrow(newest_versions(uploads))
        )
        updates = supervised_table(affected_log, how).join(
            affected_ids.side, "id", "left_semi"
        )
        table.upsert(table.version() + 1, updates, affected_ids.rows)
        _acknowledge_batches(table, pending)
    return table.read()


def _recompute_affected_sums(versions: DataFrame, first_batch: int) -> DataFrame:
    """Compute each affected group's sums as of each commit; the sums are null for empty groups.

    All commits share two passes over the log. Sums are recomputed from the row versions valid at
    each commit, because subtracting a very large corrected value would leave rounding error.
    """
    batch_no = col("batch_no")
    valid_from = col("since")
    valid_to = col("until")
    commits_by_group = (
        versions.filter(_changed_since_batch(first_batch))
        .select(*_DAILY_KEY, explode(array(valid_from, valid_to)).alias("batch_no"))
        .filter(batch_no >= first_batch)
        .groupBy(_DAILY_KEY)
        .agg(collect_set(batch_no).alias("commits"))
    )
    affected_groups = LookupTable(commits_by_group, _DAILY_KEY)
    partial_sums = sum_readings(
        affected_groups.narrow(versions), "since", "until"
    ).join(affected_groups.rows, _DAILY_KEY)

    is_valid = (valid_from.isNull() | (valid_from <= batch_no)) & (
        valid_to.isNull() | (batch_no < valid_to)
    )
    sum_exprs = [
        F.sum(when(is_valid, col(name))).alias(name)
        for name in ("row_count", "value_count", "value_sum")
    ]
    per_commit = partial_sums.withColumn("batch_no", explode("commits"))
    return per_commit.groupBy(*_DAILY_KEY, "batch_no").agg(*sum_exprs)


def _changed_since_batch(batch_no: int) -> Column:
    """Return whether a row version was created or superseded in batch `batch_no` or later."""
    return (col("since") >= batch_no) | (col("until") >= batch_no)


def _is_batch(batch_no: int) -> Column:
    return col("batch_no") == batch_no


def _get_pending_batches(table: KeyedTable, uploads: DataFrame) -> dict[int, int]:
    """Return batch sizes in batch order, from the first batch not fully applied to `table`."""
    counts = uploads.groupBy("batch_no").agg(count_distinct("row_no"))
    batch_sizes = dict(sorted(collect_at_most(counts, MAX_BATCHES, "batches")))
    applied = _get_acknowledged_batches(table)
    first_pending = next(
        (n for n, size in batch_sizes.items() if size > applied.get(n, 0)), None
    )
    if first_pending is None:
        return {}
    if incomplete := [
        n
        for n, size in applied.items()
        if n > first_pending and batch_sizes.get(n, 0) < size
    ]:
        raise ValueError(
            f"batch {first_pending} has new rows, so all of {incomplete} are needed again"
        )
    return {n: size for n, size in batch_sizes.items() if n >= first_pending}


def _acknowledge_batches(table: KeyedTable, batch_sizes: Mapping[int, int]) -> None:
    """Write a marker file per committed batch. A lost marker only causes a harmless replay."""
    for batch_no, size in batch_sizes.items():
        touch_file(
            table.spark, f"{table.path}/_receipts/{table.version()}_{batch_no}_{size}"
        )


def _get_acknowledged_batches(table: KeyedTable) -> dict[int, int]:
    """Return the size of each applied batch. Replaying a batch invalidates all later ones."""
    marker_names = list_directory(table.spark, f"{table.path}/_receipts")
    applied = {}
    for _, batch_no, size in sorted(
        tuple(map(int, name.split("_"))) for name in marker_names
    ):
        while applied and next(reversed(applied)) >= batch_no:
            applied.popitem()
        applied[batch_no] = size
    return applied
