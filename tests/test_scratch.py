"""Test that scratch cleanup deletes only the job's own intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from morrow.sources.files import exists, touch_file
from morrow.sources.tables import write_parquet
from morrow.sources.workspace import new_folder, new_result_path, scratch


def test_scratch_deletes_intermediate_tables_and_keeps_results(spark):
    existing_path = new_folder(spark, "earlier")
    touch_file(spark, existing_path)
    with scratch(spark, "job"):
        intermediate_path = new_folder(spark, "between")
        result_df = write_parquet(
            write_parquet(spark.range(3), intermediate_path),
            new_result_path(spark, "result"),
        )
    assert not Path(urlparse(intermediate_path).path).parent.exists()
    assert exists(spark, existing_path) and result_df.count() == 3


def test_failed_nested_job_deletes_only_its_own_tables(spark):
    with scratch(spark, "outer"):
        touch_file(spark, before_path := new_folder(spark, "before"))
        with pytest.raises(RuntimeError), scratch(spark, "inner"):
            touch_file(spark, inner_path := new_folder(spark, "inner"))
            raise RuntimeError
        touch_file(spark, after_path := new_folder(spark, "after"))
        assert exists(spark, before_path) and not exists(spark, inner_path)
    assert not exists(spark, before_path) and not exists(spark, after_path)


def test_scratch_keeps_tables_from_other_threads(spark, side_by_side):
    with scratch(spark, "job"):
        touch_file(
            spark,
            other_thread_path := side_by_side.submit(
                new_folder, spark, "other"
            ).result(),
        )
    assert exists(spark, other_thread_path)


def test_new_folder_is_picklable_for_executors():
    assert cloudpickle.loads(cloudpickle.dumps(new_folder)).__name__ == "new_folder"
