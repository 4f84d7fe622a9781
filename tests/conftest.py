import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.records import write_inputs
from txwatch import workspace
from txwatch.session import build_session
from txwatch.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone far from UTC to expose timezone-dependent results."""
    conf = {
        # Allow two attempts per task so tests can inject a failure into the first.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("txwatch-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def setting(spark) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def whole_rows_stored(monkeypatch) -> list[int]:
    """Record the row count of each materialized intermediate with full payment rows, detected by ``customer_name``."""
    counts, original_store = [], workspace.store

    def store_and_count(df, spark):
        stored_df, location = original_store(df, spark)
        if "customer_name" in stored_df.columns:
            counts.append(stored_df.count())
        return stored_df, location

    monkeypatch.setattr(workspace, "store", store_and_count)
    return counts


@pytest.fixture
def later_run(monkeypatch):
    """Return a function that simulates a new process by resetting the lake's record of the files it has written."""
    return lambda: monkeypatch.setattr("txwatch.sources.lake._made_here", set())
