"""Reference queries for the corpus reports expressible in SQL, used to validate them with DuckDB on small datasets."""

from __future__ import annotations

from importlib.resources import files


def get_report_sql(name: str) -> str:
    """Return the SQL for the named report. The query reads the ``documents`` view, whose ids must be unique."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
