"""Shared fixtures for the Spark session and landing directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import feeds, odd_landing
from workflow_audit import Audit, Method, Settings, Store
from workflow_audit.jobs import catalogs, scanning
from workflow_audit.session import checkpoint, create_session
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session with partition coalescing off and a non-UTC time zone to expose reliance on either setting."""
    session = create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return feeds.write_feeds(
        tmp_path_factory.mktemp("odd"), **odd_landing.generate_feeds(seed=1)
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def landing_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_settings(spark, sample_dir) -> Settings:
    """Return settings for a store populated by running all stages upstream of proposals on the sample feeds."""
    audit = Audit.with_scratch_store(spark, sample_dir, EXAMPLE_SETTINGS)
    for job in (catalogs.load_repos, catalogs.load_actions, catalogs.load_tags):
        job(audit, audit.store)
    for method in Method:
        scanning.scan_checkouts(audit, audit.store, method)
        scanning.flag_outdated(audit, audit.store, method)
    audit.store.replace(
        tables.PR_LEDGER, Audit(spark, sample_dir, EXAMPLE_SETTINGS).ledger
    )
    return audit.settings


@pytest.fixture
def query_settings(request, landing_dir, odd_dir) -> Settings:
    """Cover both query modes: read edge-case feeds from the landing directory and sample data from the store."""
    return (
        EXAMPLE_SETTINGS
        if landing_dir == odd_dir
        else request.getfixturevalue("sample_settings")
    )


@pytest.fixture
def run_query(spark, landing_dir, query_settings) -> Callable[[Callable], DataFrame]:
    return lambda query: query(spark, landing_dir, query_settings)


@pytest.fixture(scope="session")
def run_selected_queries(
    request, spark
) -> Callable[[str, Settings], dict[Callable, Future]]:
    """Run the queries of all selected tests that use ``result`` concurrently, as a single query leaves cores idle."""
    queries = {
        test.callspec.params["query"]
        for test in request.session.items
        if "result" in test.fixturenames
    }

    @cache
    def run_all(landing_dir: str, settings: Settings) -> dict[Callable, Future]:
        def run(query: Callable) -> DataFrame:
            return checkpoint(query(spark, landing_dir, settings)).rows

        with ThreadPoolExecutor(5) as pool:
            return {query: pool.submit(run, query) for query in queries}

    return run_all


@pytest.fixture
def result(run_selected_queries, landing_dir, query_settings, query) -> DataFrame:
    """Return the DataFrame produced by the test's ``query`` parameter."""
    return run_selected_queries(landing_dir, query_settings)[query].result()


@pytest.fixture
def land(spark, tmp_path) -> Callable[..., str]:
    """Write rows to a per-test landing directory and return its path. Each call adds one file per feed."""
    return lambda **rows_by_feed: feeds.write_feeds(
        tmp_path / "landing", **rows_by_feed
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def sql_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark SQL configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
