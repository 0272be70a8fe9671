"""Rebuilding the mart after corrections: contents, removal of what was replaced, and stops in the middle."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from mrrlens import schemas
from mrrlens.operators.corrections import merge_by_customer, merge_changes
from mrrlens.operators.fact import fact_customer_month
from mrrlens.operators.reports import mrr_bridge
from mrrlens.plans import refresh
from mrrlens.sources import storage
from mrrlens.sources.storage import TableVersions
from mrrlens.sources.tables import read_source
from tests.compare import assert_same_rows
from tests.fixtures import m


@pytest.fixture()
def built(spark, small_dir, scratch):
    refresh.raw_load(spark, small_dir, scratch)
    refresh.staging_refresh(spark, scratch)
    versions = TableVersions(spark, scratch)
    counts = {r.table_name: r.row_count for r in refresh.mart_build(spark, scratch, versions=versions).collect()}
    return versions, counts


def version_folders(root, table):
    return sorted(os.listdir(f"{root}/mart/{table}"))


def corrected_fact(spark, data_dir):
    return fact_customer_month(merge_changes(read_source(spark, data_dir, "customer_month"),
                                             read_source(spark, data_dir, "customer_month_changes")))


def test_rebuild_replaces_tables_and_reports(spark, small_dir, scratch, built):
    versions, counts = built
    os.makedirs(f"{scratch}/mart/dim_plan/kept-by-someone-else")
    refresh.publish_view(spark, spark.table("mart.mrr_bridge"), "mart.another_bridge", scratch)
    changes = read_source(spark, small_dir, "customer_month_changes")
    want = corrected_fact(spark, small_dir)
    for _ in range(2):  # rebuilding again changes nothing
        rows = {r.table_name: (r.rows_before, r.rows_after)
                for r in refresh.mart_rebuild(spark, scratch, changes, versions).collect()}
        before = counts["fact_customer_month"]
        counts["fact_customer_month"] = want.count()
        assert rows == {t: (before if t == "fact_customer_month" else n, n) for t, n in counts.items()}
        fact = spark.table("mart.fact_customer_month").select(*want.columns)
        assert_same_rows(fact.collect(), want.collect())
        assert_same_rows(spark.table("mart.mrr_bridge").collect(), mrr_bridge(want).collect())
        assert len(version_folders(scratch, "fact_customer_month")) == 1
    assert len(version_folders(scratch, "dim_plan")) == 2 and "kept-by-someone-else" in version_folders(
        scratch, "dim_plan")
    assert spark.table("mart.another_bridge").count() == 60


def test_the_snapshot_is_shuffled_once_by_customer_and_once_by_month(spark, small_dir):
    staged = {name: read_source(spark, small_dir, name) for name in schemas.SOURCE_TABLES}
    for changes in (None, read_source(spark, small_dir, "customer_month_changes")):
        fact = refresh.mart_frames(staged, changes)["mart.fact_customer_month"]
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 2, plan


def test_changes_merged_by_customer_equal_the_merge(spark):
    jan, feb = m("2024-01"), m("2024-02")
    early, late = (datetime(2024, 3, day, tzinfo=timezone.utc) for day in (1, 2))
    snapshot = spark.createDataFrame([(1, jan, 1, 10), (1, jan, 1, 10), (1, feb, None, 0), (2, jan, 2, 20), (3, jan, 3, 30)],
                                     schemas.CUSTOMER_MONTH)
    # Made-up corrections: a later one wins, of equal times the larger id; one deletion, one new row, one missing MRR.
    changes = spark.createDataFrame([
        (1, 1, jan, 1, 11, "upsert", late), (2, 1, jan, 1, 12, "upsert", early), (3, 2, jan, None, None, "delete", late),
        (4, 2, jan, 2, 21, "upsert", early), (5, 4, feb, 1, 5, "upsert", late), (6, 4, feb, 1, 6, "upsert", late),
        (7, 3, jan, None, None, "upsert", late)], schemas.CUSTOMER_MONTH_CHANGES)
    want = [(1, jan, 1, 11), (1, feb, None, 0), (3, jan, None, None), (4, feb, 1, 6)]
    assert_same_rows(merge_by_customer(snapshot, changes).collect(), want)
    assert_same_rows(merge_changes(snapshot, changes).collect(), want)


def test_one_month_is_read_alone(spark, built):
    fact = spark.table("mart.fact_customer_month")
    month = fact.filter("month_start = date'2024-05-01'")
    assert month.count() and {os.path.basename(os.path.dirname(f)) for f in month.inputFiles()} <= {
        os.path.basename(os.path.dirname(f)) for f in fact.inputFiles()}
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan


def test_a_stop_in_the_middle_leaves_a_complete_mart(spark, small_dir, scratch, built, monkeypatch):
    versions, counts = built
    changes = read_source(spark, small_dir, "customer_month_changes")
    old = spark.table("mart.fact_customer_month").collect()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:  # all new versions are written, none is published yet
        broken.setattr(storage, "point_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.mart_rebuild(spark, scratch, changes, versions)
    assert_same_rows(spark.table("mart.fact_customer_month").collect(), old)
    with monkeypatch.context() as broken:  # published, but what was replaced is still there
        broken.setattr(TableVersions, "remove_replaced", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.mart_rebuild(spark, scratch, changes, versions)
    refresh.mart_rebuild(spark, scratch, changes, versions)
    want = corrected_fact(spark, small_dir)
    assert_same_rows(spark.table("mart.fact_customer_month").select(*want.columns).collect(), want.collect())
    assert all(len(version_folders(scratch, t)) == 1 for t in refresh.MART_TABLES)
