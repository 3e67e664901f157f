import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import append_to_tables
from wardlight.schema import TABLE_TYPES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so test with a large UTC offset.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: many partitions, no broadcast joins, and hot-key handling."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr("wardlight.operators.skew.BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("wardlight.operators.skew.MIN_HOT_ROWS", 100)
    monkeypatch.setattr("wardlight.operators.ordering.ONE_TASK_ROWS", 0)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder with the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write each edge-case table as three files and return the data directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = awkward.build_edge_case_tables()
    for part in range(3):
        append_to_tables(
            data_dir, **{name: rows[part::3] for name, rows in tables.items()}
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_TYPES, ())
    )
