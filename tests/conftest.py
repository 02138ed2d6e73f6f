"""Shared fixtures: a local Spark session and input tables.

``TEST_DATA_DIR`` must point to the directory containing the sample tables (``sf0.001``, ``sf0.01``, ``sf0.1``).
"""

import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from impactband.session import build_session
from tests import made_up
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("impactband tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def large_dir():
    """Return the directory of the 20,000-paper sample dataset."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the 2,000-paper sample dataset."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the 200-paper sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small synthetic tables of edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="module")
def pool(spark):
    """Yield a thread pool to submit a module's jobs before its tests. Small jobs mostly wait, so they overlap well."""
    with ThreadPoolExecutor(4) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes lists of row dicts, keyed by table name, to a new data directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )


@pytest.fixture
def matrix():
    """Return a mostly zero matrix of small signed integer values whose first and last rows are all zero."""
    rng = np.random.default_rng(3)
    values = rng.integers(-4, 5, (600, 6)) * (rng.random((600, 6)) < 0.5)
    values[[0, -1]] = 0
    return values.astype(float)


@pytest.fixture
def classes(matrix):
    """Return labels for three classes that are separable only with a two-feature interaction."""
    return np.where(matrix[:, 0] <= -2, 2, (matrix[:, 1] > 0) ^ (matrix[:, 2] > 0))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
