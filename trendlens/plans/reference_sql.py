"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file reads the input tables as views named after them
(``video_trending``, ``churn_customers``, ...) in DuckDB's dialect.  The tests
run the file and the Spark job over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text stored for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    """Every stored reference query by job name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
