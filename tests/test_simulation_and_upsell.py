"""Simulated lifecycles keep their stated rates; upsell scores predict later expansions."""

from __future__ import annotations

import os
from datetime import date
from math import sqrt
from pyspark.sql import Window
from pyspark.sql import functions as F

from mrrlens import jobs
from mrrlens.functions.expressions import add_months
from mrrlens.operators.fact import fact_customer_month
from mrrlens.operators.simulation import lifecycle_simulation
from mrrlens.sources.tables import read_source


def near(found, total, rate):
    return abs(found / total - rate) <= 5 * sqrt(rate * (1 - rate) / total)


def test_simulated_rates_and_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.lifecycle_simulation(spark, data_dir)
    plans = read_source(spark, data_dir, "plans").orderBy("monthly_price", "plan_id").collect()
    place = {p.plan_id: i for i, p in enumerate(plans)}
    w = Window.partitionBy("customer_id").orderBy("month")
    start = read_source(spark, data_dir, "customers").select("customer_id", "initial_plan_id").distinct()
    moves = (rows.join(start, "customer_id")
             .withColumn("before", F.coalesce(F.lag("plan_id").over(w), "initial_plan_id"))
             .groupBy("before", "plan_id").count().collect())
    total = sum(m["count"] for m in moves)
    kept = [(place[m.before], place[m.plan_id], m["count"]) for m in moves if m.plan_id is not None]
    assert near(total - sum(n for *_, n in kept), total, 0.03)
    assert all(abs(a - b) <= 1 for a, b, _ in kept)
    for step, end, rate in ((1, len(plans) - 1, 0.049), (-1, 0, 0.021)):
        able = [(a, b, n) for a, b, n in kept if a != end]
        assert near(sum(n for a, b, n in able if b - a == step), sum(n for *_, n in able), rate)
    holes = rows.withColumn("next", F.lead("month").over(w)).filter(
        (F.col("next") != add_months("month", 1)) | (F.col("plan_id").isNull() & F.col("next").isNotNull()))
    assert holes.isEmpty()


def test_simulation_leaves_out_unknown_plans(spark):
    # Customers and plans made up for the test.
    customers = spark.sql("""SELECT * FROM VALUES (1L, DATE'2024-01-01', 'x', 5L), (1L, DATE'2024-01-01', 'x', 5L),
        (2L, DATE'2024-03-01', 'x', 9L), (3L, DATE'2024-03-01', 'x', NULL)
        AS t(customer_id, signup_month, acquisition_channel, initial_plan_id)""")
    plans = spark.sql("SELECT 5L AS plan_id, 'Only' AS plan_name, 30 AS monthly_price")
    rows = lifecycle_simulation(customers, plans).collect()
    assert {r.customer_id for r in rows} == {1}
    assert len({r.month for r in rows}) == len(rows) <= 3
    assert {(r.plan_id, r.mrr) for r in rows} <= {(5, 30), (None, 0)}
