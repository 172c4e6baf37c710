import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from morrow.session import start_session
from tests.studies import (
    write_edge_case_study,
    write_empty_study,
    write_predictable_study,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Other suites import this fixture, so it must not reconfigure an active session.
    if active_session := SparkSession.getActiveSession():
        return active_session
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def study_dir() -> str:
    """Return the path to a sample study with about 100 participants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_study(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def predictable_dir(tmp_path_factory) -> str:
    return write_predictable_study(tmp_path_factory.mktemp("predictable"))


@pytest.fixture(scope="session", params=["study_dir", "awkward_dir", "empty_dir"])
def any_study_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def side_by_side():
    """Yield a thread pool for concurrent queries, which mostly wait when tables are small."""
    with ThreadPoolExecutor(6) as pool:
        yield pool
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small tables use all shuffle partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr("morrow.operators.joins.BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
