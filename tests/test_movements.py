"""The movement splits add up to the bridge flows they refine."""

from __future__ import annotations

import os

import pytest

from mrrlens.operators import histories, movements, reports
from mrrlens.operators.fact import fact_customer_month
from mrrlens.sources.tables import read_source
from tests.fixtures import series


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_splits_add_up_to_bridge(spark, data_root, folder):
    cm = read_source(spark, os.path.join(data_root, folder), "customer_month")
    fact = fact_customer_month(cm)
    bridge = {r.month_start: r for r in reports.mrr_bridge(fact).collect()}
    for r in movements.new_mrr_split(fact).collect():
        assert r.first_time_mrr + r.reactivated_mrr == bridge[r.month_start].new_mrr
    for r in movements.plan_change_split(histories.row_history(cm)).collect():
        b = bridge[r.month_start]
        assert r.expansion_plan_change_mrr + r.expansion_same_plan_mrr == b.expansion_mrr
        assert r.contraction_plan_change_mrr + r.contraction_same_plan_mrr == b.contraction_mrr


def test_reactivation_is_split_out(spark):
    fact = fact_customer_month(series(spark, A=[50, 0, 100], B=[None, None, 70]))
    third = {r.month_start.month: r for r in movements.new_mrr_split(fact).collect()}[3]
    assert (third.first_time_mrr, third.reactivated_mrr) == (70, 100)


def test_plan_bridge_reconciles_and_sums_to_bridge(spark):
    # Made-up histories: a plan switch up, a switch down, a churn and a new customer.
    from mrrlens import schemas
    from tests.fixtures import m
    rows = [(1, m("2024-01"), 1, 50), (1, m("2024-02"), 2, 100), (1, m("2024-03"), 2, 100),
            (2, m("2024-01"), 2, 100), (2, m("2024-02"), 2, 120), (2, m("2024-03"), 1, 50),
            (3, m("2024-01"), 1, 50), (3, m("2024-02"), None, 0),
            (4, m("2024-02"), 1, 40), (4, m("2024-03"), 1, 40),
            # From the free plan to a paid one and back: new revenue, then churn.
            (5, m("2024-01"), 9, 0), (5, m("2024-02"), 2, 100), (5, m("2024-03"), 9, 0)]
    cm = spark.createDataFrame(rows, schemas.CUSTOMER_MONTH)
    got = {(r.month_start.month, r.plan_id): r
           for r in movements.plan_bridge(histories.row_history(cm)).collect()}
    assert all(r.bridge_diff == 0 for r in got.values())
    feb1, feb2 = got[(2, 1)], got[(2, 2)]
    assert (feb1.transfer_out_mrr, feb1.churned_mrr, feb1.new_mrr) == (50, 50, 40)
    assert (feb2.transfer_in_mrr, feb2.expansion_mrr, feb2.new_mrr) == (50, 70, 100)
    assert (got[(3, 2)].churned_mrr, got[(3, 9)].churned_mrr) == (100, 0)
    bridge = {r.month_start.month: r for r in reports.mrr_bridge(fact_customer_month(cm)).collect()}
    for month in (1, 2, 3):
        plans = [r for (mo, _), r in got.items() if mo == month]
        assert sum(r.ending_mrr for r in plans) == bridge[month].ending_mrr
        flows = sum(r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr
                    + r.transfer_in_mrr - r.transfer_out_mrr for r in plans)
        b = bridge[month]
        assert sum(r.transfer_in_mrr for r in plans) == sum(r.transfer_out_mrr for r in plans)
        for flow in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"):
            assert sum(r[flow] for r in plans) == b[flow]
        assert flows == b.new_mrr + b.expansion_mrr - b.contraction_mrr - b.churned_mrr
