"""Independent DuckDB reference queries used to verify job results."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"

# These jobs read their records from the feed files rather than the feed_rows table.
_FILE_JOBS = {
    "append_warehouse_database",
    "load_and_report",
    "load_warehouse",
    "load_warehouse_database",
    "retract_deliveries",
}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def _resolve_view_dependencies(query: str, views: dict[str, str]) -> dict[str, str]:
    """Return the shared views a query reads, directly or transitively, in dependency order."""
    deps: dict[str, str] = {}
    for name, definition in views.items():
        if re.search(rf"\b(FROM|JOIN) {name}\b", query):
            deps |= _resolve_view_dependencies(definition, views) | {name: definition}
    return deps


def with_views(query: str, from_files: bool = False) -> str:
    """Make a query self-contained by adding CTEs for its shared views, such as ``star``."""
    paths = sorted((_SQL_FOLDER / "views").glob("*.sql"))
    views = {path.stem: path.read_text(encoding="utf-8") for path in paths}
    if from_files:
        views["parsed"] = views["parsed"].replace("FROM feed_rows", "FROM file_records")
    deps = _resolve_view_dependencies(query, views)
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in deps.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if deps else query


def get_job_sql(job: str) -> str:
    """Return the reference query that computes a job's expected result from the input tables."""
    return with_views(
        (_SQL_FOLDER / f"{job}.sql").read_text(encoding="utf-8"), job in _FILE_JOBS
    )
