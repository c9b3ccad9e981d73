"""Batch reports: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame."""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_file(name: str) -> str:
    """DuckDB statement stating what report ``name`` returns, as kept beside the reports."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
