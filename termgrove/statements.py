"""Reference SQL queries for validating job results locally with DuckDB.

Each ``<job>.sql`` is in the ``sql`` directory next to the job's module. It reads the input tables by
name and may start with ``-- uses: a, b`` to include queries from ``plans/sql/shared``. If a job produces
the same result as another with a different plan, its file contains only ``-- same as: <that job>``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_BATCH_SQL_DIR = files("termgrove.plans") / "sql"
_STREAMING_SQL_DIR = files("termgrove.streaming") / "sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    filenames = (
        entry.name
        for sql_dir in (_BATCH_SQL_DIR, _STREAMING_SQL_DIR)
        for entry in sql_dir.iterdir()
    )
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_job_sql(job: str) -> str:
    """Build a self-contained query that returns the same rows as ``job``."""
    query = (
        (_STREAMING_SQL_DIR if job.startswith("stream_") else _BATCH_SQL_DIR)
        / f"{job}.sql"
    ).read_text()
    alias_match = re.fullmatch(r"-- same as: (\w+)\n", query)
    return build_job_sql(alias_match[1]) if alias_match else prepend_shared_ctes(query)


def prepend_shared_ctes(query: str) -> str:
    """Prepend the direct and transitive shared dependencies of ``query`` as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in uses_match[1].split(", ") if uses_match else ():
            if name not in ctes:
                cte_sql = (_BATCH_SQL_DIR / "shared" / f"{name}.sql").read_text()
                resolve_dependencies(cte_sql)
                ctes[name] = cte_sql

    resolve_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"
