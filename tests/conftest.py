from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pagefold.session import build_session, local_settings
from tests.odd_archive import generate_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse_settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    return build_session("pagefold-tests", local_settings(cores=8) | warehouse_settings)


@pytest.fixture(scope="session")
def sample_archive() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample archive sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
