"""Edge cases of the movement rules and reports on tiny made-up histories."""

from __future__ import annotations

from decimal import Decimal

from mrrlens import schemas
from mrrlens.operators import checks, dimensions, histories, reports
from mrrlens.operators.fact import fact_customer_month
from tests.fixtures import m, series


def labels(fact):
    return [r.mrr_movement_type for r in fact.orderBy("customer_id", "month_start").collect()]


def bridge_rows(fact):
    return {r.month_start: r for r in reports.mrr_bridge(fact).collect()}


def test_customer_gap_returns_flat(spark):
    fact = fact_customer_month(series(spark, A=[50, 50, 50], B=[100, None, 100]))
    assert labels(fact) == ["New", "Flat", "Flat", "New", "Flat"]
    diffs = [r.bridge_diff for r in reports.mrr_bridge(fact).collect()]
    assert diffs == [0, -100, 100]


def test_empty_month_is_skipped(spark):
    cm = series(spark, A=[50, None, 100])
    fact = fact_customer_month(cm)
    bridge = reports.mrr_bridge(fact).collect()
    assert [r.month_start for r in bridge] == [m("2024-01"), m("2024-03")]
    assert bridge[1].beginning_mrr == 50
    assert dimensions.dim_date(cm).count() == 3
    cost = spark.createDataFrame([(1, "Referral", m("2024-02"), Decimal("80.00"))],
                                 schemas.ACQUISITION_COST)
    growth = reports.growth_efficiency(fact, cost).collect()
    assert [g.marketing_spend for g in growth] == [Decimal("0.00"), Decimal("0.00")]


def test_vanishing_customer(spark):
    fact = fact_customer_month(series(spark, A=[50, 50], B=[100, None]))
    b = bridge_rows(fact)[m("2024-02")]
    assert b.bridge_diff == -100
    r = {x.month_start: x for x in reports.monthly_retention(fact).collect()}[m("2024-02")]
    assert r.logo_retention_rate == 1.0
    assert (b.beginning_mrr, r.beginning_mrr_existing) == (150, 50)


def test_repeated_zero(spark):
    fact = fact_customer_month(series(spark, A=[50, 0, 0]))
    assert labels(fact) == ["New", "Churn", "Inactive"]
    assert [r.is_churn_month for r in fact.orderBy("month_start").collect()] == [False, True, True]


def test_reactivation(spark):
    fact = fact_customer_month(series(spark, A=[50, 0, 100]))
    assert labels(fact) == ["New", "Churn", "New"]
    cost = spark.createDataFrame([], schemas.ACQUISITION_COST)
    g = {r.month_start: r for r in reports.growth_efficiency(fact, cost).collect()}[m("2024-02")]
    assert g.churn_rate == Decimal("1.0000") and g.arpu is None and g.ltv is None
    react = histories.reactivations(fact).collect()
    assert [(r.reactivated_month, r.last_paying_month, r.months_away, r.prior_mrr)
            for r in react] == [(m("2024-03"), m("2024-01"), 2, 50)]


def test_no_spend(spark):
    fact = fact_customer_month(series(spark, A=[50, 0], B=[None, 100]))
    cost = spark.createDataFrame([], schemas.ACQUISITION_COST)
    g = {r.month_start: r for r in reports.growth_efficiency(fact, cost).collect()}[m("2024-02")]
    assert (g.cac, g.ltv, g.ltv_cac_ratio) == (Decimal("0.00"), Decimal("100.00"), None)


def test_duplicate_cost_rows_are_summed(spark):
    fact = fact_customer_month(series(spark, A=[50]))
    row = (1, "Referral", m("2024-01"), Decimal("100.00"))
    cost = spark.createDataFrame([row, row], schemas.ACQUISITION_COST)
    g = reports.growth_efficiency(fact, cost).first()
    assert (g.marketing_spend, g.cac) == (Decimal("200.00"), Decimal("200.00"))


def test_negative_mrr(spark):
    fact = fact_customer_month(series(spark, A=[50, -10, 0]))
    assert labels(fact) == ["New", "Other", "Expansion"]
    assert [r.bridge_diff for r in reports.mrr_bridge(fact).collect()] == [0, -60, 0]


def test_net_expansion(spark):
    fact = fact_customer_month(series(spark, A=[50, 100]))
    r = reports.monthly_retention(fact).collect()[1]
    assert (r.grr, r.nrr) == (1.0, 2.0)


def test_empty_input_keeps_schemas(spark):
    cm = spark.createDataFrame([], schemas.CUSTOMER_MONTH)
    fact = fact_customer_month(cm)
    assert fact.count() == 0 and dimensions.dim_date(cm).count() == 0
    cost = spark.createDataFrame([], schemas.ACQUISITION_COST)
    for df, schema in ((reports.mrr_bridge(fact), schemas.MRR_BRIDGE),
                       (reports.monthly_retention(fact), schemas.MONTHLY_RETENTION),
                       (reports.growth_efficiency(fact, cost), schemas.GROWTH_EFFICIENCY)):
        assert df.count() == 0
        assert schemas.same_columns(df.schema, schema)


def test_repeated_rows_count_once(spark):
    cm = series(spark, A=[50, 60])
    doubled = cm.unionByName(cm)
    assert fact_customer_month(doubled).count() == 2
    grain = checks.check_grain(doubled).collect()
    assert sorted((r.rows, r.distinct_rows) for r in grain) == [(2, 1), (2, 1)]


def test_broken_history_is_reported(spark):
    cm = series(spark, A=[50, 50, 50], B=[100, None, 100])
    fact = fact_customer_month(cm)
    assert [r.month_start for r in checks.check_bridge(reports.mrr_bridge(fact)).collect()] == \
        [m("2024-02"), m("2024-03")]
    customers = spark.createDataFrame([(1, m("2024-01"), "Referral", 1),
                                       (2, m("2024-01"), "Referral", 1)], schemas.CUSTOMERS)
    found = checks.check_lifecycle(histories.row_history(cm), customers).collect()
    assert (2, m("2024-03"), "skipped_month") in [tuple(r) for r in found]
