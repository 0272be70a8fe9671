"""Versions over time, as-of joins, retention from sketches, patterns and plan flows against plain loops."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from mrrlens import jobs, schemas
from mrrlens.operators.arrivals import corrections_at_arrival
from mrrlens.operators.corrections import snapshot_as_of
from mrrlens.operators.fact import fact_customer_month
from mrrlens.operators.movements import movement_patterns
from mrrlens.operators.plan_flows import plan_flow_error, plan_flow_forecast
from mrrlens.plans.history_store import HistoryStore
from mrrlens.sources.tables import read_source
from tests.compare import assert_same_rows
from tests.fixtures import customer_month_df, m


def at(day, hour=0):
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day, hours=hour)


def change(change_id, month, plan, mrr, op, when, customer=1):
    return (change_id, customer, m(month), plan, mrr, op, when)


def changes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_MONTH_CHANGES)


# Made-up corrections of one customer-month: no change, equal times, deletion, a copy and a new row.
CHANGES = [
    change(1, "2024-01", 1, 50, "upsert", at(40)),
    change(3, "2024-01", 2, 80, "upsert", at(41)),
    change(2, "2024-01", 2, 70, "upsert", at(41)),
    change(4, "2024-01", None, None, "delete", at(50)),
    change(5, "2024-01", None, None, "delete", at(51)),
    change(6, "2024-01", 2, 80, "upsert", at(60)),
    change(6, "2024-01", 2, 80, "upsert", at(60)),
    change(7, "2024-03", 1, 10, "upsert", at(70)),
    change(8, "2024-02", None, None, "delete", at(45), customer=2),
]


def test_history_by_hand(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history")
    store.initialise(customer_month_df(spark, [(1, "2024-01", 1, 50), (1, "2024-01", 1, 50)]))
    for batch in (CHANGES[4:], CHANGES[:5], CHANGES):
        store.apply(changes_df(spark, batch))
    got = [(r.month, r.plan_id, r.mrr, r.known_from and r.known_from.date(), r.known_to and r.known_to.date())
           for r in store.history().collect()]
    day = {d: at(d).date() for d in (41, 50, 60, 70)}
    assert_same_rows(got, [(m("2024-01"), 1, 50, None, day[41]), (m("2024-01"), 2, 80, day[41], day[50]),
                           (m("2024-01"), 2, 80, day[60], None), (m("2024-03"), 1, 10, day[70], None)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_past_snapshot_is_in_the_history(spark, data_root, folder, scratch):
    data_dir = os.path.join(data_root, folder)
    rows, changes = (read_source(spark, data_dir, n) for n in ("customer_month", "customer_month_changes"))
    store = HistoryStore(spark, f"{scratch}/history", buckets=2)
    store.initialise(rows)
    for part in range(3):
        store.apply(changes.filter(F.pmod(F.col("change_id"), F.lit(3)) == part))
    history = store.history().cache()
    for time in (datetime(2021, 1, 1, tzinfo=timezone.utc), datetime(2023, 5, 17, 12, tzinfo=timezone.utc),
                 changes.agg(F.max("loaded_at")).first()[0].astimezone(timezone.utc)):
        want = snapshot_as_of(rows, changes, time).collect()
        known = (F.col("known_from").isNull() | (F.col("known_from") <= F.lit(time))) & (
            F.col("known_to").isNull() | (F.col("known_to") > F.lit(time)))
        assert_same_rows(history.filter(known).select("customer_id", "month", "plan_id", "mrr").collect(), want)
        assert_same_rows(store.snapshot_as_of(time).collect(), want)
    history.unpersist()


def test_corrections_at_arrival_equal_a_loop(spark, odd_dir):
    rows, changes = (read_source(spark, odd_dir, n) for n in ("customer_month", "customer_month_changes"))
    months = defaultdict(dict)
    for r in rows.collect():
        months[r.customer_id][r.month] = (r.month, r.plan_id, r.mrr)
    want = set()
    for r in changes.withColumn("day", F.to_date("loaded_at")).collect():
        begun = [v for month, v in months[r.customer_id].items() if month <= r.day]
        want.add((r.change_id, r.customer_id, r.month, r.loaded_at, *max(begun, default=(None,) * 3)))
    assert_same_rows(corrections_at_arrival(changes, rows).collect(), want)


def test_a_month_that_begins_at_arrival_counts(spark):
    months = customer_month_df(spark, [(1, "2024-01", 1, 50), (1, "2024-02", None, 0), (2, "2024-03", 1, 5)])
    changes = changes_df(spark, [change(1, "2024-01", 1, 1, "upsert", at(31)),
                                 change(2, "2024-01", 1, 1, "upsert", at(30, 23)),
                                 change(3, "2024-01", 1, 1, "upsert", at(30), customer=2)])
    got = {r.change_id: (r.current_month, r.current_plan_id, r.current_mrr)
           for r in corrections_at_arrival(changes, months).collect()}
    assert got == {1: (m("2024-02"), None, 0), 2: (m("2024-01"), 1, 50), 3: (None, None, None)}


def test_retention_from_sketches(spark, small_dir):
    paying = defaultdict(set)
    channels = {r.customer_id: r.channel for r in jobs.channels.customer_channels(
        read_source(spark, small_dir, "customers")).collect()}
    for r in read_source(spark, small_dir, "customer_month").filter("mrr > 0").collect():
        paying[channels.get(r.customer_id, "Unknown"), r.month].add(r.customer_id)
    want = [(c, a, b, len(paying[c, a]), len(paying[c, a] & paying[c, b]))
            for c, a in paying for d, b in paying if c == d and a < b]
    # So few customers are kept exactly.
    assert_same_rows(jobs.retention_between_months(spark, small_dir).collect(), want)


def test_movement_patterns_equal_a_loop(spark, odd_dir):
    fact = fact_customer_month(read_source(spark, odd_dir, "customer_month"))
    histories = defaultdict(list)
    for r in fact.orderBy("month_start").collect():
        histories[r.customer_id].append((r.month_start.year * 12 + r.month_start.month, r.mrr, r.mrr_movement_type))
    latest = max(rows[-1][0] for rows in histories.values())
    seen, churned = Counter(), Counter()
    for rows in histories.values():
        for i in range(2, len(rows)):
            month, mrr, _ = rows[i]
            if mrr > 0 and month <= latest - 3:
                pattern = " > ".join(x[2] for x in rows[i - 2:i + 1])
                seen[pattern] += 1
                churned[pattern] += any(x[2] == "Churn" and x[0] <= month + 3 for x in rows[i + 1:])
    assert_same_rows(movement_patterns(fact).collect(), [(p, n, churned[p], churned[p] / n) for p, n in seen.items()])


def test_plan_flows_by_hand(spark):
    """Half of plan 1 moves to plan 2 each month, half of plan 2 leaves; plan 3 is new."""
    rows = [(1, "2024-01", 1, 5), (1, "2024-02", 1, 5), (1, "2024-03", 2, 5), (2, "2024-01", 1, 5),
            (2, "2024-02", 2, 5), (2, "2024-03", 2, 5), (3, "2024-01", 2, 0), (3, "2024-02", None, 0),
            (4, "2024-01", 2, 5), (4, "2024-02", 2, 5), (5, "2024-03", 3, 5), (6, "2024-03", 1, 5),
            (7, "2024-01", 1, 5), (7, "2024-02", 1, 5), (7, "2024-03", 1, 5), (7, "2024-03", 1, 5)]
    got = {(r.month_start, r.plan_id): r.expected_customers
           for r in plan_flow_forecast(customer_month_df(spark, rows), 2).collect()}
    # Moves before March: plan 1 to 1 three times and to 2 twice; plan 2 to 2 twice and away twice.
    one, two = 3 / 5, 2 / 5
    first = {1: 2 * one, 2: 2 * two + 2 / 2, 3: 1.0, None: 2 / 2}
    second = {1: first[1] * one, 2: first[1] * two + first[2] / 2, 3: 1.0, None: first[None] + first[2] / 2}
    want = {(m(month), p): v for month, plans in (("2024-04", first), ("2024-05", second)) for p, v in plans.items()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_plan_flows_add_up_and_past_forecasts_were_close(spark, data_root):
    rows = read_source(spark, os.path.join(data_root, "sf0.01"), "customer_month")
    latest = rows.agg(F.max("month")).first()[0]
    now = rows.filter((F.col("month") == F.lit(latest)) & F.col("plan_id").isNotNull()).distinct().count()
    months = plan_flow_forecast(rows).groupBy("month_start").agg(F.sum("expected_customers").alias("n")).collect()
    assert len(months) == 6 and all(abs(r.n - now) < 1e-6 for r in months)
    error = plan_flow_error(rows).agg(F.sum(F.abs(F.col("expected_customers") - F.col("actual_customers"))),
                                      F.sum("actual_customers")).first()
    assert error[0] < 0.15 * error[1]
