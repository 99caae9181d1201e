"""Checking SQL (DuckDB dialect) stating the result of the jobs whose output is fixed by their input.

Each ``sql/<job>.sql`` file reads the input tables as views named after them (``batch_rows``,
``survey_messages`` ...) and returns the job's columns. Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(job: str) -> str:
    """The checking SQL of one job."""
    return (SQL_DIR / f"{job}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Checking SQL of every job that has one, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
