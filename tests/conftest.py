import os
from pathlib import Path

import pytest

from subtally.operators.timeline import MIN_SLICE_ROWS
from subtally.session import build_session
from subtally.sources.inputs import Inputs
from subtally.storage.tables import StoredTable
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            MIN_SLICE_ROWS: "32",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a StoredTable by name in the test's temporary directory."""
    return lambda name, *file_format: StoredTable(
        spark, str(tmp_path / name), *file_format
    )
