"""Parquet source tables, read under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrlens import schemas


class SchemaMismatch(ValueError):
    """A source table's columns differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail when ``df`` lacks, adds or retypes a declared column of ``name``."""
    declared = schemas.ALL_TABLES[name]
    if not schemas.same_columns(df.schema, declared):
        raise SchemaMismatch(
            f"{name}: expected {declared.simpleString()}, found {df.schema.simpleString()}")
    return df


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table and verify its schema before any work starts.

    The check only reads the Parquet footer; column pruning and filter
    pushdown still apply to whatever the caller selects afterwards.
    """
    return check_schema(spark.read.parquet(table_path(data_dir, name)), name)


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, data_dir, n) for n in names]
