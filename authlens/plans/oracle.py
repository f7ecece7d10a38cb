"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file reads the input tables as views under their own
names. The test suite runs them on DuckDB and compares the results with the
Spark jobs; they are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
