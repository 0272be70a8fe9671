"""Independent SQL statements of what several queries return.

Each ``operators/sql/<query>.sql`` file states one query's result in plain
SQL over views named after the source tables (written for DuckDB). The test
suite runs them next to the Spark jobs as a cross-check.
"""

from __future__ import annotations

from importlib import resources


def result_statements() -> dict[str, str]:
    folder = resources.files("mrrlens.operators") / "sql"
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
