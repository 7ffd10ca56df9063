"""Fixtures for the shared Spark session, the sample extracts, and DuckDB connections to the same files."""

import os
from pathlib import Path

import pytest

from riskloom.operators.skew import BLOCK_ROWS_CONF_KEY
from riskloom.runtime import build_session, session_settings
from tests.rough_data import write_dirty_copy
from tests.support import CLUSTER_LIKE_CONFIG, connect_duckdb


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Return the path to the only sample with enough defaults to evaluate fitted models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def small_db(small_dir):
    return connect_duckdb(small_dir)


@pytest.fixture(scope="session")
def large_db(large_dir):
    return connect_duckdb(large_dir)


@pytest.fixture(params=[100_000, 7], ids=["whole groups", "split groups"])
def any_block_size(request, spark):
    """Run a test twice, the second time with a block size small enough to trigger skew handling."""
    with session_settings(spark, {BLOCK_ROWS_CONF_KEY: request.param}):
        yield


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def rough_db(rough_dir):
    return connect_duckdb(rough_dir)


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONFIG):
        yield
