"""Cross-table reconciliation: billed customers, spend and signup months that disagree.

All joins here are on customer_id between large tables; they shuffle on that
key (or are broadcast by adaptive execution when a side proves small at run
time). Each side is reduced to one row per customer first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.operators.dimensions import dim_customer
from mrrlens.operators.fact import distinct_snapshot


def _ids(df: DataFrame) -> DataFrame:
    return df.select("customer_id").distinct()


def orphan_customer_rows(customer_month: DataFrame, customers: DataFrame,
                         acquisition_cost: DataFrame) -> DataFrame:
    """Billed customers without a customers record, their footprint and spend flag."""
    footprint = distinct_snapshot(customer_month).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("mrr").cast("bigint").alias("total_mrr"))
    orphans = footprint.join(_ids(customers), "customer_id", "left_anti")
    costed = _ids(acquisition_cost).withColumn("has_cost_row", F.lit(True))
    return (orphans.join(costed, "customer_id", "left")
            .withColumn("has_cost_row", F.coalesce("has_cost_row", F.lit(False))))


def unmatched_spend(acquisition_cost: DataFrame, customers: DataFrame,
                    customer_month: DataFrame) -> DataFrame:
    """Spend attributed to customer ids that have no customers record."""
    spend = acquisition_cost.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.coalesce(F.sum("cac"), F.lit(0)).cast("decimal(22,2)").alias("total_cac"))
    unmatched = spend.join(_ids(customers), "customer_id", "left_anti")
    billed = _ids(customer_month).withColumn("billed", F.lit(True))
    return (unmatched.join(billed, "customer_id", "left")
            .withColumn("billed", F.coalesce("billed", F.lit(False))))


def signup_mismatch(customers: DataFrame, customer_month: DataFrame,
                    acquisition_cost: DataFrame) -> DataFrame:
    """Customers whose first billed month or booked spend month differs from signup."""
    cust = dim_customer(customers).select("customer_id", "signup_month")
    billed = customer_month.groupBy("customer_id").agg(
        F.min("month").alias("first_billed_month"))
    # Reduce cost rows to distinct (customer, booking month) before the join, so
    # a customer with very many cost rows cannot skew the join.
    booked = (acquisition_cost.select("customer_id", F.col("signup_month").alias("cost_month"))
              .distinct())
    cost = (booked.join(cust.withColumnRenamed("signup_month", "booked_signup"), "customer_id")
            .groupBy("customer_id").agg(
                F.min("cost_month").alias("min_cost_month"),
                F.max("cost_month").alias("max_cost_month"),
                F.max(F.col("cost_month") != F.col("booked_signup")).alias("cost_month_differs")))
    rows = (cust.join(billed, "customer_id", "left").join(cost, "customer_id", "left")
            .withColumn("billed_month_differs",
                        F.col("first_billed_month").isNotNull()
                        & (F.col("first_billed_month") != F.col("signup_month")))
            .withColumn("cost_month_differs", F.coalesce("cost_month_differs", F.lit(False))))
    return (rows.filter(F.col("billed_month_differs") | F.col("cost_month_differs"))
            .select("customer_id", "signup_month", "first_billed_month", "min_cost_month",
                    "max_cost_month", "billed_month_differs", "cost_month_differs"))
