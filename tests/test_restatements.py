"""Causes and history of restated MRR, channel payback, cohorts and text imports."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mrrlens import jobs, schemas
from mrrlens.operators import cohorts
from mrrlens.sources.tables import read_source
from tests.fixtures import m


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def sums(rows, key, *values):
    out = defaultdict(lambda: [0] * len(values))
    for r in rows:
        out[r[key]] = [a + r[v] for a, v in zip(out[r[key]], values, strict=True)]
    return {k: v for k, v in out.items() if any(v)}


def test_causes_add_up_to_the_restatement(spark, folder):
    causes = jobs.restatement_by_cause(spark, folder).collect()
    impact = jobs.restatement_impact(spark, folder).withColumn(
        "paying", F.col("active_after") - F.col("active_before")).collect()
    assert sums(causes, "month_start", "mrr_change", "paying_change") == \
        sums(impact, "month_start", "mrr_change", "paying")
    assert {"billing fix", "unknown"} <= {r.reason for r in causes}
    assert all(r.reason == r.reason.strip().lower() for r in causes)


def test_last_revision_is_the_corrected_snapshot(spark, folder):
    history = jobs.mrr_revision_history(spark, folder).collect()
    last = {r.month_start: r for r in sorted(history, key=lambda r: r.months_after_close)}
    merged = {r.month: r for r in jobs.changes_merge_preview(spark, folder).groupBy("month").agg(
        F.sum("mrr").alias("mrr"), F.count_if(F.col("mrr") > 0).alias("paying")).collect()}
    assert {k: (r.ending_mrr, r.paying_customers) for k, r in last.items() if k in merged} == \
        {k: (r.mrr, r.paying) for k, r in merged.items()}
    # As known at the start of July 2024, which is five closes after January's.
    known = jobs.snapshot_as_of(spark, folder).filter(F.col("month") == "2024-01-01").agg(F.sum("mrr")).first()[0]
    assert [r.ending_mrr for r in history if (r.month_start, r.months_after_close) == (m("2024-01"), 5)] == [known]


def test_gap_causes_add_up_to_the_bridge(spark, folder):
    causes = jobs.bridge_gap_causes(spark, folder).collect()
    assert sums(causes, "month_start", "gap") == sums(
        jobs.mrr_bridge(spark, folder).collect(), "month_start", "bridge_diff")
    assert len({(r.month_start, r.customer_id) for r in causes}) == len(causes)


def test_channel_spend_adds_up_to_the_cohorts(spark, folder):
    by_channel = jobs.channel_payback(spark, folder).collect()
    assert sums(by_channel, "signup_month", "cohort_spend") == sums(
        jobs.cac_payback(spark, folder).collect(), "signup_month", "cohort_spend")


def test_cohorts_and_payback_by_hand(spark):
    customers = spark.createDataFrame(
        [(1, m("2024-01"), "Referral", 1), (2, m("2024-01"), "x", 1), (3, m("2024-01"), "x", 1)] * 2, schemas.CUSTOMERS)
    rows = [(1, m("2024-01"), 1, 100), (1, m("2024-02"), 1, 150), (1, m("2024-03"), 1, 60),
            (2, m("2024-01"), 1, 40), (3, m("2024-02"), 1, 500)]
    snapshot = spark.createDataFrame(rows + rows[:2], schemas.CUSTOMER_MONTH)
    got = [tuple(r)[1:] for r in cohorts.net_revenue_cohorts(customers, snapshot).orderBy("age_months").collect()]
    assert got == [(0, 2, 140, 0, 0, 0, 1.0), (1, 2, 140, 50, 0, 40, 150 / 140), (2, 2, 140, 0, 40, 40, 60 / 140)]
    cost = spark.createDataFrame(
        [(1, " referral", m("2024-01"), Decimal(200)), (1, "Content", m("2024-02"), None),
         (2, "Content", m("2024-01"), Decimal(400)), (9, "Content", m("2024-01"), Decimal(1))],
        "customer_id long, acquisition_channel string, signup_month date, cac decimal(12,2)")
    got = {tuple(r)[1:] for r in cohorts.channel_payback(customers, snapshot, cost).collect()}
    assert got == {("Referral", 1, Decimal(200), 1), ("Content", 2, Decimal(400), None)}


LINES = [
    (1, "plans", " 7 ", " Pro ", "+50", None), (2, "plans", "7.0", "", "2147483648", None),
    (3, "customer_month", "9", "2024-02-29", None, "-5"), (4, "customer_month", "9", "2023-02-29", "1", ""),
    (5, "acquisition_cost", "1", "Referral", "2024-01-01", "9999999999.994"),
    (6, "acquisition_cost", "1", "Referral", "0000-01-01", "9999999999.995"),
    (7, "acquisition_cost", "1", None, "2024-1-01", "1,000.00"), (8, "Plans", "1", "a", "1", None),
    (9, "plans", "1", "a", "1", "extra"), (10, "acquisition_cost", "1", "", "2024-01-01", "."),
]


def test_feed_may_be_a_folder_of_part_files(spark, small_dir, scratch):
    """Large tables are folders of part files; streams read them like the batch jobs."""
    for name in ("customer_month", "customer_month_changes"):
        read_source(spark, small_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = jobs.changes_merge_preview(spark, small_dir)
    got = jobs.changes_stream_merge(spark, scratch)
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()
    changes = read_source(spark, small_dir, "customer_month_changes").select("change_id").distinct().count()
    assert jobs.changes_dedup_stream(spark, scratch).count() == changes
    volumes = jobs.change_volume_windows(spark, scratch).agg(F.sum("changes")).first()[0]
    assert volumes == changes
