"""Test that sketch estimates are within tolerance of exact results from DuckDB."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import desc

from morrow.operators import sketches
from morrow.queries import profiling, profiling_sql
from morrow.sources.tables import read_observations
from tests.compare import assert_same_rows, run_sql


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates(spark, any_study_dir):
    profile = run_sql(profiling_sql.PROFILE_COLUMNS, any_study_dir).to_pylist()
    exact = {column["column_name"]: column for column in profile}
    estimates = profiling.approx_distinct_profile(spark, any_study_dir).collect()
    assert [row.column_name for row in estimates] == ["id", "time", "variable"]
    for name, row_count, estimate in estimates:
        assert row_count == exact[name]["row_count"]
        assert is_within_tolerance(estimate, exact[name]["distinct_count"])


def test_daily_coverage(spark, any_study_dir):
    sql = """
        SELECT time::DATE AS date, variable, list(id) AS ids FROM observations
        WHERE COLUMNS(*) IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    exact = {
        (r["date"], r["variable"]): r["ids"]
        for r in run_sql(sql, any_study_dir).to_pylist()
    }
    for row in profiling.approx_daily_coverage(spark, any_study_dir).collect():
        ids = exact.pop((row.date, row.variable))
        assert row.value_count == len(ids)
        assert row.id_estimate >= 1 and is_within_tolerance(
            row.id_estimate, len(set(ids))
        )
    assert not exact


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_study_dir):
    sql = """
        SELECT variable, list(value ORDER BY value) AS sorted FROM observations
        WHERE variable IS NOT NULL AND isfinite(value) GROUP BY variable"""
    exact = {
        row["variable"]: row["sorted"]
        for row in run_sql(sql, any_study_dir).to_pylist()
    }
    quantiles = profiling.approx_value_quantiles(spark, any_study_dir).collect()
    assert len(quantiles) == len(exact) * len(sketches.DEFAULT_PERCENTILES)
    for variable, percentile, count, quantile in quantiles:
        values = exact[variable]
        tolerance = 0.002 * count + 1
        min_rank = bisect_left(values, quantile) + 1
        max_rank = bisect_right(values, quantile)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


def test_estimates_are_invariant_to_duplicates_and_row_order(spark, study_dir):
    log_df = read_observations(spark, study_dir)
    duplicated_df = (
        log_df.union(log_df).repartition(7).sortWithinPartitions(desc("row_no"))
    )
    for estimator in (sketches.approx_column_profile, sketches.approx_daily_coverage):
        expected_df, actual_df = (
            estimator(df).drop("row_count", "value_count")
            for df in (log_df, duplicated_df)
        )
        assert_same_rows(actual_df, expected_df)
