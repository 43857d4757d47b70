"""Reference SQL kept beside the jobs.

Each ``sql/<name>.sql`` file states, in plain SQL over the stored tables (registered as views
under their table names), what one job returns. The files are written for DuckDB and serve as
independent statements of the results: the test suite runs them and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
