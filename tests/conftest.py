"""Shared pytest fixtures, including the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import InjectedFailure, write_tables
from trackside.plans.catalog import JOBS
from trackside.session import build_session
from trackside.sources.tables import PublishedTable
from trackside.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The test datasets are too small to benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use UTC+05:45 to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started_jobs(request, spark):
    """Yield a future for each ``(job, folder)`` pair used by the module's selected tests.

    Jobs run four at a time because a single job leaves most cores idle on data this small.
    """

    def run_job(job: str, data_dir: str):
        return JOBS[job](spark, data_dir).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, folder): pool.submit(run_job, job, request.getfixturevalue(folder))
        for job, folder in dict.fromkeys(
            (case["job"], case["folder"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, folder) -> str:
    return request.getfixturevalue(folder)


@pytest.fixture
def result(started_jobs, job, folder):
    """Return the output of ``job`` on the data fixture named by ``folder``, as an Arrow table."""
    return started_jobs[job, folder].result()


@pytest.fixture
def out(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def output_dir(spark, tmp_path):
    """Yield an output directory for job reruns, with an isolated database for the job's tables."""
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.catalog.setCurrentDatabase(database)
    yield str(tmp_path / "output")
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a callable that injects a failure after the named table's next version is written."""
    original_write = PublishedTable._write_version
    tables_to_fail = set()

    def write_then_fail(table: PublishedTable, *args) -> None:
        original_write(table, *args)
        if table.spec.name in tables_to_fail:
            tables_to_fail.remove(table.spec.name)
            raise InjectedFailure("made-up crash")

    monkeypatch.setattr(PublishedTable, "_write_version", write_then_fail)
    return tables_to_fail.add
