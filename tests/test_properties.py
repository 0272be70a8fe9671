"""Invariants of the bridge and retention on generated, well-formed histories."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mrrlens import schemas
from mrrlens.operators import reports
from mrrlens.operators.fact import fact_customer_month

MRR = st.sampled_from([10, 50, 100, 200])


HORIZON = 8


@st.composite
def histories(draw):
    """Gap-free, non-negative histories over a fixed span.

    Each customer pays every month from its start either to the last month
    of the span or until one zero row that cancels it.
    """
    customers = draw(st.integers(min_value=1, max_value=6))
    rows = []
    for cid in range(1, customers + 1):
        start = draw(st.integers(min_value=0, max_value=HORIZON - 1))
        cancel = None
        if start + 1 < HORIZON:
            cancel = draw(st.one_of(st.none(),
                                    st.integers(min_value=start + 1, max_value=HORIZON - 1)))
        end = HORIZON if cancel is None else cancel
        for k in range(start, end):
            rows.append((cid, k, draw(MRR)))
        if cancel is not None:
            rows.append((cid, cancel, 0))
    return [(cid, datetime.date(2024 + (i // 12), i % 12 + 1, 1), None if mrr == 0 else 1, mrr)
            for cid, i, mrr in rows]


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=histories())
def test_bridge_reconciles_and_retention_is_consistent(spark, rows):
    cm = spark.createDataFrame(rows, schemas.CUSTOMER_MONTH)
    fact = fact_customer_month(cm)
    bridge = {r.month_start: r for r in reports.mrr_bridge(fact).collect()}
    retention = {r.month_start: r for r in reports.monthly_retention(fact).collect()}
    counts = {r.month_start: r for r in reports.customer_counts(fact, "month_start").collect()}
    for month, b in bridge.items():
        r, c = retention[month], counts[month]
        assert b.bridge_diff == 0
        assert r.retained_customers + c.churned_customers == r.existing_customers
        assert b.active_customers == r.existing_customers + c.new_customers - c.churned_customers
        assert r.beginning_mrr_existing == b.beginning_mrr
        if r.grr is not None:
            assert 0 <= r.grr <= 1 and r.grr <= r.nrr


@SETTINGS
@given(rows=histories())
def test_deltas_sum_to_last_mrr(spark, rows):
    fact = fact_customer_month(spark.createDataFrame(rows, schemas.CUSTOMER_MONTH))
    totals = {r.customer_id: r["sum(mrr_delta)"] for r in fact.groupBy("customer_id")
              .sum("mrr_delta").collect()}
    last = {}
    for cid, month, _, mrr in sorted(rows, key=lambda r: (r[0], r[1])):
        last[cid] = mrr
    assert totals == last


@SETTINGS
@given(rows=histories())
def test_input_order_and_partitioning_change_nothing(spark, rows):
    base = reports.mrr_bridge(fact_customer_month(
        spark.createDataFrame(rows, schemas.CUSTOMER_MONTH))).collect()
    shuffled = spark.createDataFrame(list(reversed(rows)), schemas.CUSTOMER_MONTH).repartition(3)
    assert reports.mrr_bridge(fact_customer_month(shuffled)).collect() == base
