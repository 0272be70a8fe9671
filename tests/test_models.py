"""Predictive and approximate reports: held-out accuracy, fixed points and error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from mrrlens import jobs
from mrrlens.functions.expressions import add_months
from mrrlens.operators import rankings, reports
from mrrlens.operators.fact import distinct_snapshot, fact_customer_month
from mrrlens.sources.tables import read_source


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_percentiles_within_rank_error(spark, small_dir):
    cm = read_source(spark, small_dir, "customer_month")
    approx = {r.month_start: r for r in rankings.approx_mrr_percentiles(cm).collect()}
    values = {}
    for r in rankings.paying_rows(cm).collect():
        values.setdefault(r.month_start, []).append(r.mrr)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[month]
        assert row.paying_rows == n
        for name, q in rankings.QUANTILES.items():
            target = math.ceil(q * n)
            v = row[name]
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_approximate_active_customers_within_five_percent(spark, small_dir):
    cm = read_source(spark, small_dir, "customer_month")
    got = rankings.approx_active_customers(cm).collect()
    paying = distinct_snapshot(cm).filter(F.col("mrr") > 0)
    for r in got:
        unit = "quarter" if r.period_type == "quarter" else "year"
        rows = paying.filter(F.trunc("month", unit) == F.lit(r.period_start))
        exact = rows.select("customer_id").distinct().count()
        assert abs(r.approx_customers - exact) <= 0.05 * exact
        assert r.paying_rows == rows.count()


def test_ltv_prediction_covers_paying_customers(spark, small_dir):
    got = jobs.customer_ltv_prediction(spark, small_dir)
    cm = read_source(spark, small_dir, "customer_month")
    latest = cm.agg(F.max("month")).first()[0]
    paying = distinct_snapshot(cm).filter((F.col("month") == F.lit(latest)) & (F.col("mrr") > 0))
    assert got.count() == paying.count()
    assert got.filter((F.col("predicted_ltv") < F.col("realised_revenue"))
                      | (F.col("monthly_churn_probability") <= 0)).count() == 0
