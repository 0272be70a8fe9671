"""The layered refresh: raw load, validation, staging, mart and published reports.

Every step reads what the previous one published, so each can be rerun on its
own; every write goes through versioned tables, so a failed or stopped run
leaves the previous publication in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlens import schemas
from mrrlens.operators import checks, dimensions, reports
from mrrlens.operators.corrections import SNAPSHOT_COLUMNS, merge_by_customer
from mrrlens.operators.fact import distinct_snapshot, fact_columns, with_previous
from mrrlens.sources.catalog import create_layers, declare_raw_tables
from mrrlens.sources.csv_files import read_csv, read_raw, write_csv
from mrrlens.sources.storage import TableVersions, by_partition, cut_lineage, publish_tables
from mrrlens.sources.tables import read_source

REPORT_TABLES = {"mrr_bridge": "mart.mrr_bridge",
                 "monthly_retention": "mart.monthly_retention",
                 "growth_efficiency": "mart.growth_efficiency"}
MART_TABLES = ("dim_date", "dim_plan", "dim_customer", "fact_customer_month")
# One month of the fact can be read without the others.
MART_PARTITIONS = {"mart.fact_customer_month": "month_start"}


class ValidationFailed(RuntimeError):
    """The raw tables hold NULL keys or conflicting rows for one key."""


def _counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t.split(".")[1]).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def read_sources(spark: SparkSession, source_dir: str, source_format: str = "parquet"):
    """The four source tables, from Parquet files or headered CSV folders."""
    if source_format == "csv":
        return {name: read_raw(spark, source_dir, name) for name in schemas.SOURCE_TABLES}
    return {name: read_source(spark, source_dir, name) for name in schemas.SOURCE_TABLES}


def raw_load(spark: SparkSession, source_dir: str, root: str,
             source_format: str = "parquet") -> DataFrame:
    """Load the four source tables unchanged into the raw layer; row count per table.

    Every source schema is checked before anything is written; CSV input is
    parsed fail-fast under the declared schemas.
    """
    sources = read_sources(spark, source_dir, source_format)
    create_layers(spark, root)
    declare_raw_tables(spark, root)
    frames = {f"raw.{name}": df.select(*[f.name for f in schemas.SOURCE_TABLES[name].fields])
              for name, df in sources.items()}
    publish_tables(spark, frames, root)
    return _counts(spark, list(frames))


def raw_tables(spark: SparkSession, layer: str = "raw") -> dict[str, DataFrame]:
    return {name: spark.table(f"{layer}.{name}") for name in schemas.SOURCE_TABLES}


def input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check the raw tables, quarantine offending rows and return violation counts."""
    tables = raw_tables(spark)
    create_layers(spark, root, ("quarantine",))
    profiles = {t: cut_lineage(checks.repeated_key_rows(tables[t], schemas.TABLE_KEYS[t]))
                for t in checks.KEY_TABLES}
    publish_tables(spark, {"quarantine.rows": checks.quarantine_rows(tables, profiles),
                           "quarantine.counts": checks.validation_counts(tables, profiles)}, root)
    return spark.table("quarantine.counts")


def ensure_valid(spark: SparkSession) -> None:
    """Raise ValidationFailed when the last validation found blocking violations."""
    found = checks.blocking(spark.table("quarantine.counts")).collect()
    if found:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}"
                           for r in found)
        raise ValidationFailed(f"raw tables failed validation: {detail}")


def staging_frames(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Typed copies of the raw tables; customer-month rows gain ``is_churn_month``."""
    frames = {}
    for name, schema in schemas.SOURCE_TABLES.items():
        frames[f"staging.{name}"] = raw[name].select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    cm = frames["staging.customer_month"]
    frames["staging.customer_month"] = cm.withColumn("is_churn_month", F.col("mrr") == 0)
    return frames


def staging_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of staging from raw; returns the staged customer-month rows."""
    publish_tables(spark, staging_frames(raw_tables(spark)), root)
    return spark.table("staging.customer_month")


def mart_frames(staged: dict[str, DataFrame], changes: DataFrame | None = None) -> dict:
    """The star schema of the staged tables, with ``changes`` applied to the snapshot if given.

    The snapshot is shuffled twice: by customer to find previous rows, and by month to be stored. The
    second time only the columns go along that the others follow from. The calendar is read off the stored fact.
    """
    cm = staged["customer_month"].select(*SNAPSHOT_COLUMNS)
    snapshot = distinct_snapshot(cm.repartition("customer_id")) if changes is None else merge_by_customer(cm, changes)
    rows = with_previous(snapshot.withColumnRenamed("month", "month_start"))
    fact = "mart.fact_customer_month"
    return {
        "mart.dim_plan": dimensions.dim_plan(staged["plans"]),
        "mart.dim_customer": dimensions.dim_customer(staged["customers"]),
        fact: by_partition(rows, [MART_PARTITIONS[fact]]).select(*fact_columns()),
        "mart.dim_date": lambda stored: dimensions.dim_date(stored[fact].withColumnRenamed("month_start", "month")),
    }


def report_frames(fact: DataFrame, acquisition_cost: DataFrame) -> dict[str, DataFrame]:
    return {
        REPORT_TABLES["mrr_bridge"]: reports.mrr_bridge(fact),
        REPORT_TABLES["monthly_retention"]: reports.monthly_retention(fact),
        REPORT_TABLES["growth_efficiency"]: reports.growth_efficiency(fact, acquisition_cost),
    }


def publish_report_frames(spark: SparkSession, fact: DataFrame, acquisition_cost: DataFrame,
                          root: str, versions: TableVersions | None = None) -> None:
    """Publish the three monthly reports built from ``fact``.

    They are stored tables (readable outside this session) and also session
    views under their short names.
    """
    create_layers(spark, root, ("mart",))
    (versions or TableVersions(spark, root)).publish(report_frames(fact, acquisition_cost))
    for short, table in REPORT_TABLES.items():
        spark.table(table).createOrReplaceTempView(short)


def publish_reports(spark: SparkSession, root: str, versions: TableVersions | None = None) -> None:
    """Rebuild the three monthly reports from the mart fact and publish them."""
    publish_report_frames(spark, spark.table("mart.fact_customer_month"),
                          spark.table("staging.acquisition_cost"), root, versions)


def mart_build(spark: SparkSession, root: str, changes: DataFrame | None = None,
               versions: TableVersions | None = None) -> DataFrame:
    """Build the star schema from staging, republish the reports, count mart rows.

    ``changes`` are corrections to apply to the staged snapshot; ``versions`` keeps track of what is written.
    """
    versions = versions or TableVersions(spark, root)
    versions.publish(mart_frames(raw_tables(spark, "staging"), changes), MART_PARTITIONS)
    publish_reports(spark, root, versions)
    return _counts(spark, [f"mart.{t}" for t in MART_TABLES])


def mart_rebuild(spark: SparkSession, root: str, changes: DataFrame, versions: TableVersions) -> DataFrame:
    """Rebuild the published star schema with ``changes`` applied; rows per table before and after.

    All mart tables and reports are written anew before any is switched, and what they replace is
    removed last, as far as ``versions`` wrote it. A run that stops leaves a complete mart
    published, and repeating it gives the same tables.
    """
    # One number per table, read before the tables are replaced.
    before = spark.createDataFrame(_counts(spark, [f"mart.{t}" for t in MART_TABLES]).collect(),
                                   "table_name string, rows_before bigint")
    after = mart_build(spark, root, changes, versions).withColumnRenamed("row_count", "rows_after")
    versions.remove_replaced()
    return before.join(after, "table_name")


def monthly_refresh(spark: SparkSession, source_dir: str, root: str,
                    source_format: str = "parquet") -> DataFrame:
    """Raw load, validation, staging, mart and reports in order; returns the bridge.

    Validation runs before anything downstream is written; when it finds NULL
    or conflicting keys the run stops and the previous publication stays.
    """
    raw_load(spark, source_dir, root, source_format)
    input_validation(spark, root)
    ensure_valid(spark)
    staging_refresh(spark, root)
    mart_build(spark, root)
    return spark.table(REPORT_TABLES["mrr_bridge"]).orderBy("month_start")


def report_csv_export(fact: DataFrame, acquisition_cost: DataFrame, folder: str,
                      spark: SparkSession) -> DataFrame:
    """Write the three reports as headered CSV folders; return the bridge read back.

    The three exports are separate jobs, so the fact is built once and read
    back from the checkpoint folder by each of them.
    """
    fact = cut_lineage(fact)
    for table, df in report_frames(fact, acquisition_cost).items():
        write_csv(df, f"{folder}/{table.split('.')[1]}")
    return read_report_csv(spark, folder, "mrr_bridge")


def read_report_csv(spark: SparkSession, folder: str, report: str) -> DataFrame:
    return read_csv(spark, f"{folder}/{report}", schemas.REPORT_SCHEMAS[report])


def csv_round_trip(spark: SparkSession, sources: dict[str, DataFrame], folder: str) -> DataFrame:
    """Export each source table as CSV, read it back under its schema and compare.

    The comparison is one aggregation: rows of both sides are tagged, grouped
    on every column (NULLs equal) and their counts compared, so repeats count
    as a multiset and text is compared exactly.
    """
    parts = []
    for name, df in sources.items():
        path = f"{folder}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, schemas.SOURCE_TABLES[name])
        tagged = (df.select(F.lit(1).alias("_w"), F.lit(0).alias("_r"), *df.columns)
                  .unionByName(back.select(F.lit(0).alias("_w"), F.lit(1).alias("_r"),
                                           *df.columns)))
        per_row = tagged.groupBy(*df.columns).agg(F.sum("_w").alias("w"), F.sum("_r").alias("r"))
        parts.append(per_row.agg(
            F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows_written"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_read"),
            (F.count_if(F.col("w") != F.col("r")) == 0).alias("identical"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def publish_view(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> None:
    """Publish ``df`` under ``name``: a session view, and a stored table when ``root`` is given."""
    if root is not None:
        publish_tables(spark, {name: df}, root)
        df = spark.table(name)
    df.createOrReplaceTempView(name.split(".")[-1])
