"""Star-schema dimensions, the star join and plan lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.expressions import plan_name_key
from mrrlens.functions.joins import PLAN_CATALOGUE, broadcast_bounded


def dim_date(customer_month: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last snapshot month, inclusive.

    One global min/max (a single-row partial aggregate), then ``sequence`` and
    ``explode``; empty input gives no rows.
    """
    bounds = customer_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                           .alias("month_start"))
    return months.select(
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month_num"),
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
    )


def dim_plan(plans: DataFrame) -> DataFrame:
    """The plan catalogue keyed by plan id, names copied exactly."""
    return plans.select("plan_id", "plan_name", "monthly_price")


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customer; identical repeats once, values copied unchanged."""
    return (customers.dropDuplicates(["customer_id"])
            .select("customer_id", "signup_month", "acquisition_channel", "initial_plan_id"))


def star_join(fact: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """The fact with calendar, customer and plan attributes; no fact row is lost.

    The fact leaves its window stage hash-partitioned by customer_id and the
    customer dimension is de-duplicated on the same key, so the customer join
    needs no extra exchange. The plan catalogue is a fixed, small table and is
    broadcast.
    """
    cust = dim_customer(customers)
    return (fact.join(cust, "customer_id", "left")
            .join(broadcast_bounded(dim_plan(plans), PLAN_CATALOGUE), "plan_id", "left")
            .select("customer_id", "month_start", "plan_id", "mrr", "mrr_movement_type",
                    F.year("month_start").alias("year"),
                    F.month("month_start").alias("month_num"),
                    "signup_month", "acquisition_channel", "initial_plan_id",
                    "plan_name", "monthly_price"))


def with_list_price(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Attach ``monthly_price`` by plan id; NULL for no plan or an unknown one."""
    prices = broadcast_bounded(plans.select("plan_id", "monthly_price"), PLAN_CATALOGUE)
    return rows.join(prices, "plan_id", "left")


def list_price_lookup(distinct_rows: DataFrame, plans: DataFrame) -> DataFrame:
    return (with_list_price(distinct_rows, plans)
            .select("customer_id", "month", "plan_id", "mrr", "monthly_price"))


def plan_name_resolution(plans: DataFrame) -> DataFrame:
    """Normalised plan names with every plan id they resolve to.

    The catalogue is small and does not grow, so collecting ids per name is
    bounded by its size.
    """
    return (plans.groupBy(plan_name_key("plan_name").alias("name_key"))
            .agg(F.array_sort(F.collect_set("plan_id")).alias("plan_ids"))
            .withColumn("is_ambiguous", F.size("plan_ids") > 1))


def with_plan_id(df: DataFrame, plans: DataFrame, name_col: str = "plan_name") -> DataFrame:
    """Resolve a plan-name column to ``plan_id`` (NULL when unknown or ambiguous)."""
    resolved = (plan_name_resolution(plans)
                .select("name_key",
                        F.when(~F.col("is_ambiguous"), F.col("plan_ids")[0]).alias("plan_id")))
    return (df.withColumn("name_key", plan_name_key(name_col))
            .join(broadcast_bounded(resolved, PLAN_CATALOGUE), "name_key", "left").drop("name_key"))
