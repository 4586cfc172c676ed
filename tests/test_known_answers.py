"""Test each report against manually computed expected rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.known_answers import CASES
from tests.support import assert_same_rows, write_tables
from trackside.plans.catalog import JOBS


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected jobs on four threads and yield their futures, keyed by job name."""

    def run_job(job: str, data_dir: str) -> pa.Table:
        return JOBS[job](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(
            run_job,
            job,
            write_tables(tmp_path_factory.mktemp(job), **CASES[job].tables),
        )
        for job in (test.callspec.params["job"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(answers, job):
    actual = answers[job].result()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in CASES[job].expected
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected_rows, actual.schema))
