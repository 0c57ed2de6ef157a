"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfit.operators.skew import MIN_SLICE_ROWS_SETTING
from tallyfit.session import build_session, temporary_settings
from tallyfit.sources.tables import SCHEMAS, table_path
from tests import awkward
from tests.support import write_rows

# Disable automatic broadcast joins and treat groups of a few dozen rows as skewed,
# so tiny inputs exercise the same code paths as very large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.01", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    for name, rows in awkward.make_tables().items():
        write_rows(table_path(folder, name), name, rows)
    return folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_rows(table_path(folder, name), name, [])
    return folder


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize tests over the sample, skewed edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, awkward_dir):
    """Run the test module's ``QUERIES`` on ``data_dir`` and return a result lookup function.

    The queries run concurrently because on small tables they spend most of their time waiting.
    The edge-case dataset runs with ``LARGE_DATA_CONF``.
    """

    def run_query(query):
        result = query(spark, data_dir)
        return spark.createDataFrame(result.toArrow(), result.schema)

    settings = LARGE_DATA_CONF if data_dir == awkward_dir else {}
    with temporary_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(run_query, query) for query in request.module.QUERIES
        }
    return lambda query: futures[query].result()
