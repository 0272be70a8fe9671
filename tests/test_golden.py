"""The six-customer, five-month golden fixture through the fact, reports and cohorts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from mrrlens.operators import cohorts, reports
from mrrlens.operators.fact import fact_customer_month
from tests.compare import assert_same_rows
from tests.fixtures import (GOLDEN_ROWS, cost_df, customer_month_df, customers_df, m)

D = Decimal


@pytest.fixture()
def fact(spark):
    return fact_customer_month(customer_month_df(spark, GOLDEN_ROWS))


def test_fact_labels(fact):
    got = [(r.customer_id, r.month_start, r.prev_mrr, r.mrr_delta, r.mrr_movement_type,
            r.is_active, r.is_churn_month) for r in fact.collect()]
    want = [(c, m(mo), p, d, lab, mrr > 0, mrr == 0) for c, mo, _, mrr, p, d, lab in GOLDEN_ROWS]
    assert_same_rows(got, want)


def test_fact_schema(fact):
    assert [f.name for f in fact.schema.fields] == [
        "customer_id", "month_start", "plan_id", "mrr", "is_active", "is_churn_month",
        "prev_mrr", "mrr_delta", "mrr_movement_type"]


def test_bridge(fact):
    want = [
        (m("2024-01"), 2, 0, 250, 0, 0, 0, 250, 250, 0),
        (m("2024-02"), 4, 250, 200, 0, 0, 0, 450, 450, 0),
        (m("2024-03"), 3, 450, 0, 50, 100, 100, 300, 300, 0),
        (m("2024-04"), 3, 300, 50, 100, 50, 100, 300, 300, 0),
        (m("2024-05"), 2, 300, 0, 0, 0, 50, 250, 250, 0),
    ]
    assert_same_rows(reports.mrr_bridge(fact).collect(), want, ordered=True)


def test_retention(fact):
    want = [
        (m("2024-01"), 0, 0, None, 0, 0, 0, 0, None, None),
        (m("2024-02"), 2, 2, 1.0, 250, 0, 0, 0, 1.0, 1.0),
        (m("2024-03"), 4, 3, 0.75, 450, 50, 100, 100, 250 / 450, 300 / 450),
        (m("2024-04"), 3, 2, 2 / 3, 300, 100, 50, 100, 0.5, 250 / 300),
        (m("2024-05"), 3, 2, 2 / 3, 300, 0, 0, 50, 250 / 300, 250 / 300),
    ]
    assert_same_rows(reports.monthly_retention(fact).collect(), want, ordered=True)


def test_growth_efficiency(spark, fact):
    got = reports.growth_efficiency(fact, cost_df(spark)).collect()
    want = [
        (m("2024-01"), D("850.51"), 2, 2, 0, 0, 250, D("425.26"), D("125.00"), None, None, None),
        (m("2024-02"), D("700.25"), 2, 4, 2, 0, 450, D("350.13"), D("112.50"), D("0.0000"),
         None, None),
        (m("2024-03"), D("0.00"), 0, 3, 4, 1, 300, None, D("100.00"), D("0.2500"), D("400.00"),
         None),
        (m("2024-04"), D("75.10"), 1, 3, 3, 1, 300, D("75.10"), D("100.00"), D("0.3333"),
         D("300.00"), D("3.99")),
        (m("2024-05"), D("0.00"), 0, 2, 3, 1, 250, None, D("125.00"), D("0.3333"), D("375.00"),
         None),
    ]
    assert_same_rows(got, want, ordered=True)


def test_growth_efficiency_types(spark, fact):
    types = {f.name: f.dataType.simpleString()
             for f in reports.growth_efficiency(fact, cost_df(spark)).schema.fields}
    assert types["marketing_spend"] == "decimal(22,2)"
    assert types["cac"] == "decimal(38,2)" and types["churn_rate"] == "decimal(38,4)"


def test_cohorts(spark):
    got = cohorts.cohort_retention(customers_df(spark),
                                   customer_month_df(spark, GOLDEN_ROWS)).collect()
    want = [
        (m("2024-01"), 0, 3, 2, 250, 2 / 3, 1.0), (m("2024-01"), 1, 3, 2, 250, 2 / 3, 1.0),
        (m("2024-01"), 2, 3, 2, 200, 2 / 3, 0.8), (m("2024-01"), 3, 3, 1, 200, 1 / 3, 0.8),
        (m("2024-01"), 4, 3, 1, 200, 1 / 3, 0.8),
        (m("2024-02"), 0, 2, 2, 200, 1.0, 1.0), (m("2024-02"), 1, 2, 1, 100, 0.5, 0.5),
        (m("2024-02"), 2, 2, 1, 50, 0.5, 0.25), (m("2024-02"), 3, 2, 1, 50, 0.5, 0.25),
        (m("2024-04"), 0, 1, 1, 50, 1.0, 1.0), (m("2024-04"), 1, 1, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(got, want)
