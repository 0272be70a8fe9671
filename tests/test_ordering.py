"""Results whose row order is part of the answer."""

from __future__ import annotations

import pytest

from mrrlens import jobs


def months(rows, col):
    return [r[col] for r in rows]


def test_first_and_last_months_are_ascending(spark, small_dir):
    summary = sorted(months(jobs.monthly_summary(spark, small_dir).collect(), "month"))
    first = months(jobs.first_months(spark, small_dir).collect(), "month")
    last = months(jobs.last_months(spark, small_dir).collect(), "month")
    assert first == summary[:5]
    assert last == summary[-5:]


@pytest.mark.parametrize("name", ["mrr_bridge", "monthly_retention", "growth_efficiency",
                                  "monthly_refresh"])
def test_monthly_reports_ascend_by_month(spark, small_dir, name):
    got = months(getattr(jobs, name)(spark, small_dir).collect(), "month_start")
    assert got == sorted(got) and len(got) == len(set(got))


def test_fewer_months_than_asked_returns_all(spark):
    from mrrlens.operators.summaries import first_months, last_months
    df = spark.createDataFrame([("2024-02-01", 1, 10), ("2024-01-01", 2, 20)],
                               "month string, active_customers long, total_mrr long")
    assert [r.month for r in first_months(df).collect()] == ["2024-01-01", "2024-02-01"]
    assert [r.month for r in last_months(df).collect()] == ["2024-01-01", "2024-02-01"]
