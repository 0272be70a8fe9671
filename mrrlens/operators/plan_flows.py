"""Customers moving between plans: monthly move rates and what they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import add_months
from mrrlens.operators.fact import distinct_snapshot
from mrrlens.sources.storage import cut_lineage


def next_plans(customer_month: DataFrame) -> DataFrame:
    """Each customer-month on a plan with the customer's plan in the next calendar month; NULL is gone."""
    later = Window.partitionBy("customer_id").orderBy("month")
    return (distinct_snapshot(customer_month.select("customer_id", "month", "plan_id"))
            .withColumns({"next_month": F.lead("month").over(later), "next_plan": F.lead("plan_id").over(later)})
            .filter(F.col("plan_id").isNotNull())
            .select("month", "plan_id",
                    F.when(F.col("next_month") == add_months("month", 1), F.col("next_plan")).alias("next_plan")))


def plan_flow_forecast(customer_month: DataFrame, months: int = 6) -> DataFrame:
    """Expected customers on each plan, or gone (NULL plan), in each of the ``months`` after the latest one.

    The share of moves from a plan to each other one, over the whole history, is applied to the latest
    month's customers once per month. Who is gone stays gone; a plan without a past month keeps its customers.
    """
    latest = customer_month.agg(F.max("month").alias("latest"))
    # A row per month and pair of plans: all that follows works on tables of that size.
    moves = cut_lineage(next_plans(customer_month).groupBy("month", "plan_id", "next_plan")
                        .agg(F.count("*").alias("moves")).crossJoin(F.broadcast(latest)))
    on_plan = Window.partitionBy("plan_id")
    rates = (moves.filter("month < latest").groupBy("plan_id", "next_plan").agg(F.sum("moves").alias("moves"))
             .select("plan_id", "next_plan", (F.col("moves") / F.sum("moves").over(on_plan)).alias("rate")))
    plans = (customer_month.select("plan_id").filter("plan_id is not null").distinct()
             .unionByName(customer_month.sparkSession.createDataFrame([(None,)], "plan_id bigint")))
    now = (moves.filter("month = latest").groupBy("latest", "plan_id").agg(F.sum("moves").cast("double")
                                                                           .alias("customers")))
    steps = None
    for k in range(1, months + 1):
        stays = F.col("next_plan").isNull() & F.col("rate").isNull()
        now = cut_lineage(now.join(rates, "plan_id", "left")
                          .select("latest", F.when(stays, F.col("plan_id")).otherwise(F.col("next_plan")).alias("plan_id"),
                                  (F.col("customers") * F.coalesce("rate", F.lit(1.0))).alias("customers"))
                          .groupBy("latest", "plan_id").agg(F.sum("customers").alias("customers")))
        step = now.select(F.lit(k).alias("step"), "plan_id", F.col("customers"))
        steps = step if steps is None else steps.unionByName(step)
    grid = (latest.filter("latest is not null")
            .select("latest", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("step")).crossJoin(plans))
    return (grid.alias("g").join(steps.alias("s"), (F.col("g.step") == F.col("s.step"))
                                 & F.col("g.plan_id").eqNullSafe(F.col("s.plan_id")), "left")
            .select(add_months("latest", F.col("g.step")).alias("month_start"), "g.plan_id",
                    F.coalesce("customers", F.lit(0.0)).alias("expected_customers")))


def plan_flow_error(customer_month: DataFrame, months: int = 6) -> DataFrame:
    """The forecast made ``months`` months ago against what then happened: (month_start, plan_id, expected, actual).

    Only customers on a plan at that time are counted, as the forecast knows no one who joined later.
    """
    then = customer_month.agg(add_months(F.max("month"), -months).alias("then"))
    rows = distinct_snapshot(customer_month.select("customer_id", "month", "plan_id")).crossJoin(F.broadcast(then))
    known = rows.filter("month = then and plan_id is not null").select("customer_id")
    actual = (rows.filter("month > then and plan_id is not null").join(known, "customer_id", "left_semi")
              .groupBy(F.col("month").alias("month_start"), "plan_id").agg(F.count("*").alias("actual_customers")))
    past = customer_month.crossJoin(F.broadcast(then)).filter("month <= then").drop("then")
    return (plan_flow_forecast(past, months).filter("plan_id is not null")
            .join(actual, ["month_start", "plan_id"], "full")
            .select("month_start", "plan_id", F.coalesce("expected_customers", F.lit(0.0)).alias("expected_customers"),
                    F.coalesce("actual_customers", F.lit(0)).alias("actual_customers")))
