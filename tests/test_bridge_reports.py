"""Reports derived from the MRR bridge, worked out by hand for three customers.

Customer 1 pays 50, 100 and cancels; customer 2 joins in February with 100 and
falls to 40; customer 3 pays 30 twice and then has no row.
"""

from datetime import date

import pytest

from mrrlens.operators import channels, checks, reports, summaries
from mrrlens.operators.fact import fact_customer_month
from tests.fixtures import customers_df, m, series

JAN, FEB, MAR = m("2024-01"), m("2024-02"), m("2024-03")


@pytest.fixture()
def fact(spark):
    return fact_customer_month(series(spark, A=[50, 100, 0], B=[None, 100, 40], C=[30, 30, None]))


@pytest.fixture()
def bridge(fact):
    return reports.mrr_bridge(fact)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_bridge_and_its_gap(bridge):
    assert rows(bridge) == [(JAN, 2, 0, 80, 0, 0, 0, 80, 80, 0), (FEB, 3, 80, 100, 50, 0, 0, 230, 230, 0),
                            (MAR, 1, 230, 0, 0, 60, 100, 40, 70, -30)]
    assert rows(checks.check_bridge(bridge)) == [(MAR, 230, 40, 70, -30)]


def test_quick_ratio_and_yearly_revenue(bridge):
    assert rows(summaries.quick_ratio(bridge)) == [(JAN, 80, None), (FEB, 150, None), (MAR, -160, 0.0)]
    assert rows(summaries.arr_by_year(bridge)) == [(2024, MAR, 1, 40 * 12, None)]


def test_roll_up_to_quarter_year_and_all(bridge):
    assert rows(summaries.quarterly_bridge(bridge)) == [
        (kind, date(2024, 1, 1), 3, 0, 180, 50, 60, 100, 40) for kind in ("all", "quarter", "year")]


def test_growth_trend(bridge, fact):
    got = [r[1:3] for r in rows(summaries.mrr_trend(bridge, fact))]
    assert got == [(80, None), (230, 150 / 80), (40, -190 / 230)]


def test_headline_figures(bridge, fact):
    [row] = summaries.kpi_summary(bridge, reports.monthly_retention(fact)).collect()
    # Both of January's customers stay in February, one of two in March; 130 of 80, then 40 of 200.
    figures = {round(float(v), 6) for v in row if v is not None}
    assert {2.0, 1.0, 40.0, 0.75, round((130 / 80 + 40 / 200) / 2, 6)} <= figures


def test_channels_add_up(bridge, fact, spark):
    by_channel = channels.mrr_bridge_by_channel(fact, customers_df(spark)).collect()
    for r in bridge.collect():
        for flow in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr"):
            assert sum(c[flow] for c in by_channel if c.month_start == r.month_start) == r[flow]
