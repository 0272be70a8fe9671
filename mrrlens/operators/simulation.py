"""Simulated subscription lifecycles, a baseline to hold real revenue against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.expressions import add_months, months_between
from mrrlens.functions.joins import PLAN_CATALOGUE, broadcast_bounded
from mrrlens.operators.dimensions import dim_customer

CANCEL_RATE = 0.03
CHANGE_RATE = 0.07
UPGRADE_SHARE = 0.7


def chance(seed: int, purpose: str, month_number) -> F.Column:
    """A number from 0 to 1 that only the seed, purpose, customer and month decide."""
    mixed = F.xxhash64(F.lit(seed), F.lit(purpose), F.col("customer_id"), month_number)
    return F.shiftrightunsigned(mixed, 11) / F.lit(float(1 << 53))


def lifecycle_simulation(customers: DataFrame, plans: DataFrame, seed: int = 7) -> DataFrame:
    """One row per customer and month from signup until cancellation or the latest signup month.

    Every month a customer cancels with ``CANCEL_RATE`` (a last row without plan
    and MRR); otherwise the plan changes with ``CHANGE_RATE`` to its neighbour by
    price, up with ``UPGRADE_SHARE``, and stays at either end of the catalogue.
    Customers who start on an unknown plan are left out.
    """
    ladder = plans.agg(F.array_sort(F.collect_set(F.struct("monthly_price", "plan_id"))).alias("ladder"))
    latest = customers.agg(F.max("signup_month").alias("latest"))
    start = F.array_position(F.transform("ladder", lambda p: p.plan_id), F.col("initial_plan_id"))
    signed_up = (dim_customer(customers).filter(F.col("initial_plan_id").isNotNull())
                 .join(broadcast_bounded(ladder, PLAN_CATALOGUE))
                 .join(broadcast_bounded(latest, "one row"))
                 .withColumn("start", start.cast("int")).filter(F.col("start") > 0))
    numbers = F.sequence(F.lit(0), months_between("latest", "signup_month"))
    cancelled = F.filter(numbers, lambda m: chance(seed, "cancel", m) < CANCEL_RATE)
    lived = signed_up.withColumn("cancelled", F.get(cancelled, F.lit(0))).withColumn(
        "numbers", F.filter(numbers, lambda m: F.col("cancelled").isNull() | (m <= F.col("cancelled"))))

    def next_place(places, month):
        here = F.coalesce(F.try_element_at(places, F.lit(-1)), F.col("start"))
        step = F.when(chance(seed, "change", month) >= CHANGE_RATE, 0).when(
            chance(seed, "direction", month) < UPGRADE_SHARE, 1).otherwise(-1)
        moved = F.least(F.greatest(here + step, F.lit(1)), F.size("ladder"))
        return F.concat(places, F.array(moved))

    places = F.aggregate("numbers", F.array().cast("array<int>"), next_place)
    rows = lived.select("customer_id", "signup_month", "cancelled", "ladder",
                        F.posexplode(places).alias("number", "place"))
    plan = F.when(F.col("cancelled").isNull() | (F.col("number") < F.col("cancelled")),
                  F.element_at("ladder", F.col("place")))
    return rows.select("customer_id", add_months("signup_month", F.col("number")).alias("month"),
                       plan.plan_id.cast("long").alias("plan_id"),
                       F.coalesce(plan.monthly_price, F.lit(0)).cast("int").alias("mrr"))
