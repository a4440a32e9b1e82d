"""Shared fixtures: the Spark session and the data exports that every query is tested against."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from rowferry.plans.catalog import all_queries
from rowferry.sources.store import Store
from rowferry.sources.topics import FolderTopics
from tests.support.odd_export import EdgeCaseGenerator, write_export
from tests.support.session import LARGE_DATA_CONF, configured, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to an export of realistic sample data."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), EdgeCaseGenerator(1).export())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each export's path. The edge-case export uses the large-data config and a time zone far from UTC."""
    conf = (
        {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
        if request.param == "odd"
        else {}
    )
    with configured(spark, conf):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results_in(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Callable[[str], dict[str, Future]]:
    """Run all selected queries on an export concurrently, since one small query leaves most cores idle."""
    query_names = {
        item.callspec.params["query"]
        for item in request.session.items
        if "result" in item.fixturenames
    }

    @cache
    def run_queries(export_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(
                    lambda query=query: query(spark, export_dir).toArrow()
                )
                for name, query in all_queries().items()
                if name in query_names
            }

    return run_queries


@pytest.fixture
def result(
    results_in: Callable[[str], dict[str, Future]], data_dir: str, query: str
) -> pa.Table:
    """Return the result of the test's parametrized query on the current export."""
    return results_in(data_dir)[query].result()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "site"))


@pytest.fixture
def topics(spark: SparkSession, tmp_path: Path) -> FolderTopics:
    return FolderTopics(Store(spark, str(tmp_path / "topics")))
