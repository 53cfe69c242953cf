"""DuckDB SQL stating what each report returns, over the tables as views.

The files in ``sql/`` are named after the report they describe; tests run them
on the same tables and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The SQL of one report, or None when its result cannot be stated in SQL."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reports_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
