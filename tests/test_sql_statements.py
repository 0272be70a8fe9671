"""Each query with a SQL statement of its result agrees with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from mrrlens import jobs, schemas
from mrrlens.sql_statements import result_statements
from tests.compare import assert_same_rows

# The corrected snapshot's SQL is checked against the side-effect-free job.
JOB_FOR = {"changes_merge": jobs.changes_merge_preview}

STATEMENTS = result_statements()


def run_duckdb(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.ALL_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job = JOB_FOR.get(name) or getattr(jobs, name)
    actual = job(spark, data_dir).collect()
    expected = run_duckdb(data_dir, STATEMENTS[name])
    assert_same_rows(actual, expected)
