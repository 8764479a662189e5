import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward, worked_example
from tests.support import QueryResult, at_scale, rows_of, write_extracts
from tierwise import Extracts, Warehouse
from tierwise.queries.catalogue import QUERIES
from tierwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("tierwise tests", settings)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.fixture
def example(spark, example_dir) -> Extracts:
    return Extracts(spark, example_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def large_scale(spark):
    with at_scale(spark):
        yield


@pytest.fixture(scope="session")
def outcomes_on(request, spark, data_dir, awkward_dir, empty_dir, example_dir):
    """Return a cached function that runs the selected tests' queries concurrently on a dataset.

    The edge-case ("awkward") dataset also exercises the code paths for very large tables.
    """
    dataset_dirs = {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    dataset_dirs["example"] = example_dir
    tests = request.session.items
    test_params = [
        test.callspec.params for test in tests if "outcome" in test.fixturenames
    ]

    def run_query(name: str, dataset_dir: str) -> QueryResult:
        result_df = QUERIES[name](spark, dataset_dir)
        return QueryResult(dataset_dir, result_df.dtypes, rows_of(result_df))

    @cache
    def run_queries(dataset: str) -> dict[str, Future]:
        query_names = dict.fromkeys(
            params["query"] for params in test_params if params["outcome"] == dataset
        )
        with (
            at_scale(spark) if dataset == "awkward" else nullcontext()
        ), ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(run_query, name, dataset_dirs[dataset])
                for name in query_names
            }

    return run_queries


@pytest.fixture(params=["sample", "awkward", "empty"])
def outcome(request, outcomes_on, query) -> QueryResult:
    """Return the result of the test's ``query`` on the sample, edge-case or empty dataset."""
    return outcomes_on(request.param)[query].result()
