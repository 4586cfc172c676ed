"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements favor clarity over scalability and share no logic with the Spark code. The tests
compare the results of both. ``<job>.sql`` may reference the shared views in ``views/``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _find_referenced_views(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        path = _SQL_DIR / "views" / f"{name}.sql"
        if name not in resolved and path.exists():
            view = path.read_text(encoding="utf-8")
            _find_referenced_views(view, resolved)[name] = view
    return resolved


def inline_views(sql: str) -> str:
    """Make a query self-contained by prepending the views it references as CTEs."""
    ctes = [
        f"{name} AS (\n{view})"
        for name, view in _find_referenced_views(sql, {}).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def query(job: str) -> str:
    """Read a job's raw SQL. Use ``inline_views`` to resolve its view references."""
    return (_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8")


def load_statement(job: str) -> str:
    """Load a job's SQL with views inlined. Only the input tables need to be registered by name."""
    return inline_views(query(job))
