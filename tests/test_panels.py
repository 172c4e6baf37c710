from pathlib import Path

import pyarrow.parquet as pq

from morrow.operators import resample
from morrow.queries import panels, panels_sql
from morrow.sources.tables import read_observations
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_sorted_tuples


def test_series_are_selected_by_exact_variable_and_id(spark, awkward_dir):
    log_df = read_observations(spark, awkward_dir)
    series_df = resample.select_series(
        log_df, ["mood", "screen "], ["blank", "odd names"]
    )
    assert collect_sorted_tuples(series_df, "variable", "value") == [
        ("mood", None),
        ("screen ", -3),
    ]


def test_array_panel_supports_any_number_of_variables(
    spark, awkward_dir, output, no_broadcasts
):
    panel_df = panels.daily_panel_all_variables(spark, awkward_dir, output)
    assert_same_rows(
        panel_df, run_sql(panels_sql.DAILY_PANEL_ALL_VARIABLES, awkward_dir)
    )
    variable_index = collect_sorted_tuples(
        spark.read.parquet(f"{output}/variables"), "position", "variable"
    )
    assert variable_index == list(
        enumerate(sorted(variable for _, variable in variable_index))
    )
    assert len(variable_index) == len(panel_df.first().daily_values)


def test_export_is_globally_sorted_across_files(
    spark, awkward_dir, output, many_partitions
):
    panels.sorted_panel_export(spark, awkward_dir, output)
    files = sorted(Path(output).glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert rows == sorted(rows, key=lambda row: (row["id"], row["date"]))
