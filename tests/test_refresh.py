"""The layered refresh: schema checks, validation, idempotence and safe failure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mrrlens import schemas
from mrrlens.operators.fact import fact_customer_month
from mrrlens.operators.reports import mrr_bridge
from mrrlens.plans import refresh
from mrrlens.sources.csv_files import read_csv, write_csv
from mrrlens.sources.storage import publish_tables
from mrrlens.sources.tables import SchemaMismatch, read_source
from tests.compare import assert_same_rows


def copy_sources(spark, src, dst, change=None):
    """Copy the four source tables, optionally altering one (made-up corruption for tests)."""
    for name in list(schemas.SOURCE_TABLES) + ["customer_month_changes"]:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if change and name in change:
            df = change[name](df)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def test_raw_load_counts_and_rerun(spark, small_dir, scratch):
    first = {r.table_name: r.row_count
             for r in refresh.raw_load(spark, small_dir, scratch).collect()}
    for name in schemas.SOURCE_TABLES:
        assert first[name] == read_source(spark, small_dir, name).count()
    again = {r.table_name: r.row_count
             for r in refresh.raw_load(spark, small_dir, scratch).collect()}
    assert again == first
    assert_same_rows(spark.table("raw.customers").collect(),
                     read_source(spark, small_dir, "customers").collect())


def test_schema_mismatch_fails_before_writing(spark, small_dir, scratch):
    bad = copy_sources(spark, small_dir, f"{scratch}/src",
                       {"plans": lambda df: df.withColumn("plan_id", F.col("plan_id").cast("int"))})
    with pytest.raises(SchemaMismatch):
        refresh.raw_load(spark, bad, f"{scratch}/wh")


def test_validation_counts_and_quarantine(spark, odd_dir, scratch):
    refresh.raw_load(spark, odd_dir, scratch)
    counts = refresh.input_validation(spark, scratch).collect()
    assert len(counts) == 20
    by_rule = {(r.table_name, r.rule, r.column_name): r.violations for r in counts}
    cm = read_source(spark, odd_dir, "customer_month")
    assert by_rule[("customer_month", "repeated_row", "")] == cm.count() - cm.distinct().count()
    assert by_rule[("customer_month", "duplicate_key", "customer_id,month")] == 0
    quarantined = spark.table("quarantine.rows")
    total = sum(v for (t, rule, c), v in by_rule.items())
    assert quarantined.count() == total


def test_monthly_refresh_publishes_bridge_and_is_repeatable(spark, small_dir, scratch):
    first = refresh.monthly_refresh(spark, small_dir, scratch).collect()
    want = mrr_bridge(fact_customer_month(read_source(spark, small_dir, "customer_month")))
    assert_same_rows(first, want.collect(), ordered=True)
    assert_same_rows(refresh.monthly_refresh(spark, small_dir, scratch).collect(), first,
                     ordered=True)
    for table in refresh.REPORT_TABLES.values():
        assert spark.table(table).count() > 0


def test_failed_validation_keeps_previous_publication(spark, small_dir, scratch):
    good = refresh.monthly_refresh(spark, small_dir, f"{scratch}/wh").collect()
    conflicting = copy_sources(spark, small_dir, f"{scratch}/src", {
        "customer_month": lambda df: df.unionByName(
            df.limit(1).withColumn("mrr", F.col("mrr") + 1))})
    with pytest.raises(refresh.ValidationFailed):
        refresh.monthly_refresh(spark, conflicting, f"{scratch}/wh")
    assert_same_rows(spark.table("mart.mrr_bridge").orderBy("month_start").collect(), good,
                     ordered=True)


def test_report_export_reads_back(spark, small_dir, scratch):
    fact = fact_customer_month(read_source(spark, small_dir, "customer_month"))
    cost = read_source(spark, small_dir, "acquisition_cost")
    back = refresh.report_csv_export(fact, cost, scratch, spark)
    assert_same_rows(back.collect(), mrr_bridge(fact).collect())
    for report, build in refresh.report_frames(fact, cost).items():
        name = report.split(".")[1]
        assert_same_rows(refresh.read_report_csv(spark, scratch, name).collect(),
                         build.collect(), rel=1e-12)


def test_csv_round_trip_is_exact(spark, odd_dir, scratch):
    sources = {n: read_source(spark, odd_dir, n) for n in schemas.SOURCE_TABLES}
    rows = refresh.csv_round_trip(spark, sources, scratch).collect()
    assert all(r.identical and r.rows_written == r.rows_read for r in rows)


def test_csv_keeps_awkward_text(spark, scratch):
    rows = [(1, "", 1), (2, None, 2), (3, "two\nlines\r\nand more", 3), (4, 'a "quoted" one', 4),
            (5, "back\\slash\\", 5), (6, " spaces , and commas ", 6), (7, '""', 7), (8, '"', 8)]
    schema = "plan_id long, plan_name string, monthly_price int"
    write_csv(spark.createDataFrame(rows, schema), f"{scratch}/awkward")
    got = read_csv(spark, f"{scratch}/awkward", schemas.PLANS).collect()
    assert sorted(map(tuple, got)) == rows


def test_csv_rejects_bad_header_and_values(spark, scratch):
    plans = spark.createDataFrame([(1, "Basic", 50)], schemas.PLANS)
    write_csv(plans.select("plan_name", "plan_id", "monthly_price"), f"{scratch}/swapped")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/swapped", schemas.PLANS).collect()
    write_csv(spark.createDataFrame([("1.5", "Basic", "50")], "a string, b string, c string")
              .toDF("plan_id", "plan_name", "monthly_price"), f"{scratch}/bad")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad", schemas.PLANS).collect()


def test_refresh_from_csv_sources_matches_parquet(spark, small_dir, scratch):
    csv_dir = f"{scratch}/csv"
    for name in schemas.SOURCE_TABLES:
        write_csv(read_source(spark, small_dir, name), f"{csv_dir}/{name}")
    from_csv = refresh.monthly_refresh(spark, csv_dir, f"{scratch}/wh", source_format="csv")
    want = mrr_bridge(fact_customer_month(read_source(spark, small_dir, "customer_month")))
    assert_same_rows(from_csv.collect(), want.collect(), ordered=True)


def test_type_check_reports_unparseable_values(spark, scratch):
    from mrrlens.operators.checks import check_types
    from mrrlens.sources.csv_files import read_strings
    # Made-up rows with a bad id, a bad price and an empty (NULL) price.
    rows = [("1", "Basic", "50"), ("1.0", "Plus", "100"), ("3", "Pro", "lots"), ("4", "Free", None)]
    write_csv(spark.createDataFrame(rows, "plan_id string, plan_name string, monthly_price string"),
              f"{scratch}/plans")
    got = check_types(read_strings(spark, f"{scratch}/plans", schemas.PLANS), schemas.PLANS)
    assert sorted((r.column_name, r.value, r.rows) for r in got.collect()) == [
        ("monthly_price", "lots", 1), ("plan_id", "1.0", 1)]


def test_republished_table_follows_new_columns(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS mart")
    rows = spark.createDataFrame([(1, "a")], "id bigint, name string")
    publish_tables(spark, {"mart.changing_columns": rows}, scratch)
    publish_tables(spark, {"mart.changing_columns": rows.withColumn("size", F.lit(3))}, scratch)
    assert [tuple(r) for r in spark.table("mart.changing_columns").collect()] == [(1, "a", 3)]
    publish_tables(spark, {"mart.changing_columns": rows.select("name")}, scratch)
    assert [tuple(r) for r in spark.table("mart.changing_columns").collect()] == [("a",)]


def test_two_facts_can_be_compared(spark, small_dir):
    source = read_source(spark, small_dir, "customer_month")
    assert fact_customer_month(source).exceptAll(fact_customer_month(source)).isEmpty()
