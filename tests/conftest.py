"""Shared fixtures for Spark sessions, test datasets and job runs."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from termgrove.session import build_session
from tests.extreme_tables import (
    build_high_cardinality_tables,
    build_deep_script_tables,
    build_deep_tables,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import JobRun, write_tables
from tests.worked_tables import build_example_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session that simulates large tables by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map each test dataset's name to its directory."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    datasets = {
        "odd": generate_edge_case_tables(seed=1),
        "empty": {},
        "worked": build_example_tables(),
        "crowded": build_high_cardinality_tables(),
        "deep": build_deep_tables(),
        "deep_script": build_deep_script_tables(),
    }
    dataset_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in datasets.items()
    }
    return {
        "small": str(samples_dir / "sf0.001"),
        "medium": str(samples_dir / "sf0.01"),
        **dataset_dirs,
    }


@pytest.fixture
def odd_dir(data_dirs) -> str:
    return data_dirs["odd"]


@pytest.fixture
def empty_dir(data_dirs) -> str:
    return data_dirs["empty"]


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, shuffling_spark, data_dirs):
    """Submit the job runs the selected tests need to a thread pool, since jobs on small tables mostly wait.

    The edge-case dataset runs without broadcast joins, so both join strategies must give the same results.
    """
    cases = (
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(
            JobRun,
            job,
            shuffling_spark if tables == "odd" else spark,
            data_dirs[tables],
        )
        for job, tables in dict.fromkeys(
            (case["job"], case["tables"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(started_runs, job, tables) -> JobRun:
    """Wait for and return the run of ``job`` on ``tables``, for a test parametrized with both."""
    return started_runs[job, tables].result()


def pytest_collection_modifyitems(items):
    """Order tests that use shared job runs last, so the other tests execute while those jobs are running."""
    items.sort(key=lambda item: "run" in item.fixturenames)
