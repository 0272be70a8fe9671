"""Settled amounts, published reports and deliveries held against the stored tables."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from mrrlens import jobs, schemas
from mrrlens.operators.closings import ALWAYS, first_reports, reported_rows
from mrrlens.operators.corrections import snapshot_as_of
from mrrlens.operators.fact import fact_customer_month
from mrrlens.operators.reports import mrr_bridge
from mrrlens.plans.closing_store import PublishedBridge, SettlementStore
from mrrlens.sources.tables import read_source
from tests.compare import assert_same_rows
from tests.fixtures import m


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Made-up corrections: two before one closing, one exactly at a closing, a deletion and a late row.
ROWS = [(1, m("2024-01"), 1, 100), (1, m("2024-02"), 1, 100), (2, m("2024-01"), 1, 40), (2, m("2024-01"), 1, 40)]
CHANGES = [
    (1, 1, m("2024-01"), 1, 130, "upsert", at("2024-02-10")), (2, 1, m("2024-01"), 1, 120, "upsert", at("2024-02-11")),
    (3, 1, m("2024-02"), 1, 90, "upsert", at("2024-03-01")), (4, 2, m("2024-01"), None, None, "delete", at("2024-03-05")),
    (5, 2, m("2024-02"), 1, 40, "upsert", at("2024-03-05")), (6, 3, m("2024-02"), 1, 7, "upsert", at("2024-06-01T00:00:01")),
    (6, 3, m("2024-02"), 1, 7, "upsert", at("2024-06-01T00:00:01")),
]


@pytest.fixture()
def inputs(spark):
    return spark.createDataFrame(ROWS, schemas.CUSTOMER_MONTH), spark.createDataFrame(CHANGES, schemas.CUSTOMER_MONTH_CHANGES)


def stored(spark, folder):
    return read_source(spark, folder, "customer_month"), read_source(spark, folder, "customer_month_changes")


def test_settlement_by_hand(spark, inputs, scratch):
    snapshot, changes = inputs
    store = SettlementStore(spark, scratch)
    assert store.amounts().count() == 0
    store.settle(snapshot, changes, until=date(2024, 3, 1))
    first = [(date(2024, 3, 1), 1, 20 - 10)]
    assert_same_rows(store.amounts().collect(), first)
    # A customer whose row moves to another month owes nothing.
    for _ in range(2):
        store.settle(snapshot, changes)
        assert_same_rows(store.amounts().collect(), [*first, (date(2024, 7, 1), 3, 7)])
    store.settle(snapshot, changes.limit(0))
    assert store.amounts().count() == 2


def test_settled_amounts_add_up_to_the_corrections(spark, odd_dir):
    snapshot, _ = stored(spark, odd_dir)
    totals = Counter()
    for rows, sign in ((jobs.changes_merge_preview(spark, odd_dir), 1), (snapshot.distinct(), -1)):
        for r in rows.groupBy("customer_id").agg(F.sum("mrr").alias("mrr")).collect():
            totals[r.customer_id] += sign * (r.mrr or 0)
    amounts = jobs.correction_settlement(spark, odd_dir).collect()
    settled = Counter()
    for r in amounts:
        settled[r.customer_id] += r.amount
    assert {k: v for k, v in settled.items() if v} == {k: v for k, v in totals.items() if v}
    assert len({(r.run_date, r.customer_id) for r in amounts}) == len(amounts) > 0


def test_published_reports_equal_the_bridge_known_at_each_close(spark, odd_dir):
    snapshot, changes = stored(spark, odd_dir)
    got = {r.month_start: r for r in jobs.published_bridge(spark, odd_dir).collect()}
    months = sorted(got)
    for month in months[::12] + months[-1:]:
        close = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc) + timedelta(days=30)
        known = snapshot_as_of(snapshot, changes, close).na.fill(0, ["mrr"])
        want = mrr_bridge(fact_customer_month(known)).filter(F.col("month_start") == month).first()
        row = got[month]
        for name in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr", "bridge_diff"):
            assert row[name] == want[name], (month, name)
        assert row.opening_mrr + row.restated_mrr == want.beginning_mrr
    assert [got[b].opening_mrr for b in months[1:]] == [got[a].ending_mrr for a in months[:-1]]


def test_reported_rows_equal_a_loop(spark):
    months = [date(2023 + i // 12, i % 12 + 1, 1) for i in range(16)]
    # Made-up states that change at once, a month later, long after, or are deleted for a while.
    changes = {1: [], 2: [1], 3: [2, 3], 4: [5], 5: [1, 4, 9]}
    spans = []
    for customer, delays in changes.items():
        for i, month in enumerate(months[:12]):
            ends = [months[i + d] if i + d < len(months) else None for d in delays if i % 3 or customer == 5]
            since = [ALWAYS, *(e for e in ends if e)]
            spans += [(customer, month, a, b, 100 * i + k) for k, (a, b) in enumerate(zip(since, [*since[1:], None], strict=True))
                      if (customer, i, k) not in {(5, 4, 0), (4, 5, 1), (3, 7, 1)}]

    def known(rows, report):
        return [r for r in rows if r[2] <= report and (r[3] is None or report < r[3])]

    want = []
    for customer, month, since, until, mrr in spans:
        if month > months[1] and known([(0, 0, since, until)], month):
            before = known([r for r in spans if r[0] == customer and r[1] < month], month)
            want.append((month, mrr, max(before, key=lambda r: r[1])[4] if before else 0))
    rows = reported_rows(spark.createDataFrame(spans, "customer_id long, month date, since date, until date, mrr int"),
                         months[-1], after=months[1])
    assert_same_rows(rows.collect(), want)


def test_published_reports_do_not_gather_all_rows_of_a_customer(spark, inputs):
    snapshot, changes = inputs
    plan = first_reports(snapshot, changes, date(2024, 6, 1))._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan


def test_published_reports_stay_as_they_were(spark, inputs, scratch):
    snapshot, changes = inputs
    store = PublishedBridge(spark, scratch)
    assert store.bridge().count() == 0
    early = changes.filter(F.col("loaded_at") < F.lit(at("2024-03-02")))
    store.close_books(snapshot, early, until=date(2024, 1, 1))
    january = (date(2024, 1, 1), 0, 0, 160, 0, 0, 0, 160, 0)
    assert_same_rows(store.bridge().collect(), [january])
    # By February's close, January's row of customer 2 has moved to February.
    for _ in range(2):
        store.close_books(snapshot, changes)
        assert_same_rows(store.bridge().collect(), [january, (date(2024, 2, 1), 160, -40, 40, 0, 30, 0, 130, 0)])


def test_a_stopped_closing_is_done_again(spark, inputs, scratch):
    store = SettlementStore(spark, f"{scratch}/amounts")
    half = spark.createDataFrame([(date(2024, 3, 1), 1, 999)], "run_date date, customer_id long, amount long")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/amounts/2024-07-01-stopped")
    store.settle(*inputs)
    assert {r.amount for r in store.amounts().collect()} == {10, 7}
