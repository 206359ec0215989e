"""Fixtures shared by all tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import data_dir
from tests.odd_tables import write_edge_case_tables
from txnsentry.session import create_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder within TEST_DATA_DIR that whole queries are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset with daylight saving to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("txnsentry tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(request, tmp_path_factory):
    """Return the input directories for end-to-end query tests, keyed by dataset name."""
    edge_case_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(edge_case_dir)
    return {
        "given": data_dir(request.config.getoption("--tables", "sf0.01")),
        "odd": str(edge_case_dir),
    }


@pytest.fixture
def folder(folders, tables):
    return folders[tables]


@pytest.fixture(scope="module")
def pending_results(request, spark, folders):
    """Run the queries for the module's selected tests concurrently, since a single query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(3)
    yield {key: pool.submit(run_query, *key) for key in dict.fromkeys(selected_cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, query, tables):
    """Return the result of running ``query`` on ``tables`` as an Arrow table."""
    return pending_results[query, tables].result()


@pytest.fixture
def found(result):
    """Return the query result as a pandas DataFrame."""
    return result.to_pandas()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so that small tables behave like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
