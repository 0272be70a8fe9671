"""Headered CSV exchange files under fixed schemas.

Writing keeps text exactly: leading and trailing spaces are not trimmed,
fields are quoted where needed with RFC 4180 doubled quotes, NULL is an empty
unquoted field and an empty string is ``""``. Dates are ISO ``yyyy-MM-dd``.
Reading maps columns by the declared schema, rejects a header whose names or
order differ and fails on the first value that does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Stands for an empty text while reading, where it would otherwise be NULL or two
# quotes; private-use characters keep it apart from any delivered text.
EMPTY = "\uf8ffempty\uf8ff"


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path`` with ``df``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder under ``schema``, failing fast on bad headers or values.

    Text may hold line breaks, so a task reads a file whole.
    """
    rows = (spark.read.schema(schema).options(**CSV_OPTIONS | {"emptyValue": EMPTY})
            .option("enforceSchema", "false")
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .csv(path))
    return rows.select(*(
        F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields))


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the four source tables from ``folder/<table>`` CSV, under its declared schema."""
    from mrrlens import schemas
    return read_csv(spark, f"{folder.rstrip('/')}/{table}", schemas.SOURCE_TABLES[table])


def read_strings(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV folder with every declared column read as text, for type checks."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return read_csv(spark, path, text)
