"""Shared fixtures for the Spark session, input directories and end-to-end query results.

On inputs this small, runtime is dominated by single-threaded query planning. Queries that the selected tests request
with `runs` are therefore submitted to a thread pool up front, and the other tests run first while they complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow
import pytest
from pyspark.sql import SparkSession

from stratamart.queries import Query
from stratamart.session import build_session, temporary_settings
from stratamart.storage.folders import Folder
from stratamart.storage.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.scenarios import build_tables_for_all_outcomes
from tests.support import LARGE_DATA_CONF, Record, write_inputs

MAX_CONCURRENT_QUERIES = 4


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda item: "result_table" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    test_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def input_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each test dataset to its input directory."""
    scale_factors = {"small": "sf0.001", "sample": "sf0.01", "large": "sf0.1"}
    messy_tables = generate_messy_tables(seed=1)
    generated = {
        "messy": messy_tables,
        "empty": {
            name: messy_tables[name]
            for name in ("etl_runs", "quality_rules", "state_codes", "nation")
        },
        "every_outcome": build_tables_for_all_outcomes(),
    }
    dirs = {
        kind: os.path.join(os.environ["TEST_DATA_DIR"], name)
        for kind, name in scale_factors.items()
    }
    return dirs | {
        kind: write_inputs(tmp_path_factory.mktemp(kind), tables)
        for kind, tables in generated.items()
    }


@pytest.fixture(scope="session")
def small_dir(input_dirs: dict[str, str]) -> str:
    return input_dirs["small"]


@pytest.fixture(scope="session")
def sample_dir(input_dirs: dict[str, str]) -> str:
    return input_dirs["sample"]


@pytest.fixture(scope="session")
def messy_dir(input_dirs: dict[str, str]) -> str:
    return input_dirs["messy"]


@pytest.fixture(scope="session")
def every_outcome_dir(input_dirs: dict[str, str]) -> str:
    return input_dirs["every_outcome"]


@pytest.fixture(scope="session", autouse=True)
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession, input_dirs: dict[str, str]
) -> Iterator[dict[tuple[Query, str], Future]]:
    def run_query(query: Query, inputs: str) -> pyarrow.Table:
        # Enable the skew-handling code paths for the messy dataset.
        session = spark.newSession()
        with temporary_settings(session, LARGE_DATA_CONF if inputs == "messy" else {}):
            return query(session, input_dirs[inputs]).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if "result_table" in item.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys((case["query"], case["inputs"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(input_dirs: dict[str, str], inputs: str) -> str:
    return input_dirs[inputs]


@pytest.fixture
def result_table(
    started_queries: dict[tuple[Query, str], Future], query: Query, inputs: str
) -> pyarrow.Table:
    return started_queries[query, inputs].result()


@pytest.fixture
def result(result_table: pyarrow.Table) -> list[Record]:
    return result_table.to_pylist()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, in_catalog=True)
