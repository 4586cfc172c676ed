"""Tests that jobs without a DuckDB reference query return no rows for empty input tables."""

from __future__ import annotations

import pytest
from trackside.plans import sql
from trackside.plans.catalog import JOBS

# The two jobs excluded by name return rows even for empty input tables and are tested separately.
_JOBS_WITHOUT_SQL = set(JOBS) - {
    *sql.list_sql_jobs(),
    "import_unquoted_waits",
    "monitor_snapshot_freshness",
}


@pytest.mark.parametrize("job", sorted(_JOBS_WITHOUT_SQL))
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_job_without_reference_sql_handles_empty_tables(result):
    assert result.num_rows == 0
