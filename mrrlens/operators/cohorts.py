"""Signup cohorts, signups and initial plans, free-to-paid conversion.

Cohort grids have one row per (signup month, age), a size bounded by the
square of the number of months, never by the number of customers. The large
inputs (snapshot and customers) are reduced to that grain with partial
aggregation before they meet the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import canonical_channel, months_between, ratio
from mrrlens.operators.dimensions import dim_customer, with_list_price
from mrrlens.operators.fact import distinct_snapshot


def _members(customers: DataFrame, by_channel: bool) -> DataFrame:
    cust = dim_customer(customers)
    keys = [F.col("customer_id"), F.col("signup_month")]
    if by_channel:
        keys.append(canonical_channel("acquisition_channel").alias("channel"))
    return cust.select(*keys)


def _grid(members: DataFrame, latest, cohort_keys: list[str]) -> DataFrame:
    """Cohort sizes and one row per age from 0 to the latest month.

    ``latest`` (a scalar subquery) is evaluated once into a column and then
    referenced, rather than repeated in every expression that needs it.
    """
    sizes = (members.groupBy(*cohort_keys).agg(F.count(F.lit(1)).alias("cohort_size"))
             .withColumn("latest", latest))
    ages = F.sequence(F.lit(0), months_between("latest", "signup_month"))
    return (sizes.filter(F.col("signup_month") <= F.col("latest"))
            .select(*cohort_keys, "cohort_size", F.explode(ages).alias("age_months")))


def _activity(members: DataFrame, rows: DataFrame, cohort_keys: list[str]) -> DataFrame:
    """Paying members and member MRR per cohort and age (ages from 0 on)."""
    joined = rows.join(members, "customer_id")
    age = months_between("month", "signup_month")
    return (joined.withColumn("age_months", age)
            .filter(F.col("age_months") >= 0)
            .groupBy(*cohort_keys, "age_months").agg(
                F.count_if(F.col("mrr") > 0).alias("active_customers"),
                F.sum("mrr").cast("bigint").alias("mrr")))


def _cohort_table(customers: DataFrame, customer_month: DataFrame, by_channel: bool) -> DataFrame:
    members = _members(customers, by_channel)
    keys = ["signup_month", "channel"] if by_channel else ["signup_month"]
    rows = distinct_snapshot(customer_month).select("customer_id", "month", "mrr")
    latest = customer_month.agg(F.max("month")).scalar()
    grid = _grid(members, latest, keys)
    activity = _activity(members, rows, keys)
    return (grid.join(activity, keys + ["age_months"], "left")
            .na.fill(0, ["active_customers", "mrr"])
            .withColumn("age_months", F.col("age_months").cast("int")))


def cohort_retention(customers: DataFrame, customer_month: DataFrame) -> DataFrame:
    """Signup-cohort grid: paying members, their MRR and both retention ratios."""
    table = _cohort_table(customers, customer_month, by_channel=False)
    cohort = Window.partitionBy("signup_month")
    opening = F.max(F.when(F.col("age_months") == 0, F.col("mrr"))).over(cohort)
    return table.select(
        "signup_month", "age_months", "cohort_size", "active_customers", "mrr",
        ratio("active_customers", "cohort_size").alias("logo_retention"),
        ratio("mrr", opening).alias("revenue_retention"))


def cohort_retention_by_channel(customers: DataFrame, customer_month: DataFrame) -> DataFrame:
    """The cohort grid split by canonical acquisition channel."""
    table = _cohort_table(customers, customer_month, by_channel=True)
    return table.select("signup_month", "channel", "age_months", "cohort_size",
                        "active_customers", "mrr")


def _cohort_spend(customers: DataFrame, acquisition_cost: DataFrame) -> DataFrame:
    members = _members(customers, by_channel=False)
    spend = acquisition_cost.groupBy("customer_id").agg(F.sum("cac").alias("cac"))
    return (members.join(spend, "customer_id")
            .groupBy("signup_month").agg(F.sum("cac").alias("cohort_spend")))


def cohort_ltv(customers: DataFrame, customer_month: DataFrame,
               acquisition_cost: DataFrame) -> DataFrame:
    """Cumulative revenue per member by cohort age, beside spend per member."""
    table = _cohort_table(customers, customer_month, by_channel=False)
    upto = Window.partitionBy("signup_month").orderBy("age_months").rowsBetween(
        Window.unboundedPreceding, 0)
    spend = _cohort_spend(customers, acquisition_cost)
    return (table.withColumn("cumulative_mrr", F.sum("mrr").over(upto).cast("bigint"))
            .join(spend, "signup_month", "left")
            .select("signup_month", "age_months", "cohort_size", "cumulative_mrr",
                    ratio("cumulative_mrr", "cohort_size").alias("revenue_per_customer"),
                    ratio(F.coalesce("cohort_spend", F.lit(0)), "cohort_size")
                    .alias("spend_per_customer")))


def cac_payback(customers: DataFrame, customer_month: DataFrame,
                acquisition_cost: DataFrame) -> DataFrame:
    """Months until a cohort's cumulative MRR covers its acquisition spend."""
    ltv = cohort_ltv(customers, customer_month, acquisition_cost)
    members = _members(customers, by_channel=False)
    sizes = members.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    spend = _cohort_spend(customers, acquisition_cost)
    cohorts = (sizes.join(spend, "signup_month", "left")
               .withColumn("cohort_spend",
                           F.coalesce("cohort_spend", F.lit(0)).cast("decimal(22,2)")))
    reached = (ltv.join(cohorts.select("signup_month", "cohort_spend"), "signup_month")
               .filter(F.col("cumulative_mrr") >= F.col("cohort_spend"))
               .groupBy("signup_month").agg(F.min("age_months").alias("reached_at")))
    payback = F.when(F.col("cohort_spend") == 0, F.lit(0)).otherwise(F.col("reached_at"))
    return (cohorts.join(reached, "signup_month", "left")
            .select("signup_month", "cohort_size", "cohort_spend",
                    payback.cast("int").alias("payback_age_months")))


def net_revenue_cohorts(customers: DataFrame, customer_month: DataFrame) -> DataFrame:
    """Net revenue retention per signup cohort and age against each member's MRR at signup.

    Only members that pay in their signup month count; without a row they are at 0.
    """
    members = _members(customers, by_channel=False)
    rows = (distinct_snapshot(customer_month).select("customer_id", "month", "mrr")
            .join(members, "customer_id")
            .withColumn("age_months", months_between("month", "signup_month"))
            .filter(F.col("age_months") >= 0))
    own = Window.partitionBy("customer_id")
    base = F.max(F.when(F.col("age_months") == 0, F.col("mrr"))).over(own)
    paying = rows.withColumn("base", base).filter(F.col("base") > 0)
    rise = F.col("mrr").cast("bigint") - F.col("base")
    flows = paying.groupBy("signup_month", "age_months").agg(
        F.count(F.lit(1)).alias("present"), F.sum("base").alias("present_base"),
        F.sum(F.when(rise > 0, rise).otherwise(0)).alias("expansion_mrr"),
        F.sum(F.when((rise < 0) & (F.col("mrr") > 0), -rise).otherwise(0)).alias("contraction_mrr"),
        F.sum(F.when(F.col("mrr") <= 0, -rise).otherwise(0)).alias("fallen"))
    latest = customer_month.agg(F.max("month")).scalar()
    cohort = Window.partitionBy("signup_month")
    at_signup = F.col("age_months") == 0
    table = (_grid(members, latest, ["signup_month"]).join(flows, ["signup_month", "age_months"], "left")
             .na.fill(0)
             .withColumn("base_customers", F.max(F.when(at_signup, F.col("present"))).over(cohort))
             .withColumn("base_mrr", F.max(F.when(at_signup, F.col("present_base"))).over(cohort))
             # Members without a row at this age have fallen from their base to 0.
             .withColumn("churned_mrr", F.col("fallen") + F.col("base_mrr") - F.col("present_base")))
    kept = F.col("base_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return table.select("signup_month", F.col("age_months").cast("int"), "base_customers", "base_mrr",
                        "expansion_mrr", "contraction_mrr", "churned_mrr",
                        ratio(kept, "base_mrr").alias("nrr"))


def channel_payback(customers: DataFrame, customer_month: DataFrame,
                    acquisition_cost: DataFrame) -> DataFrame:
    """Months until each channel's monthly signup cohort has paid back its spend.

    The channel is that of the cost rows; a customer with cost rows of two
    channels belongs fully to both cohorts.
    """
    spend = (acquisition_cost
             .groupBy("customer_id", canonical_channel("acquisition_channel").alias("channel"))
             .agg(F.coalesce(F.sum("cac"), F.lit(0)).alias("spend")))
    members = _members(customers, by_channel=False).join(spend, "customer_id")
    keys = ["signup_month", "channel"]
    cohorts = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_size"),
                                         F.sum("spend").cast("decimal(22,2)").alias("cohort_spend"))
    rows = distinct_snapshot(customer_month).select("customer_id", "month", "mrr")
    earned = (_activity(members.select("customer_id", *keys), rows, keys)
              .withColumn("earned", F.sum("mrr").over(
                  Window.partitionBy(*keys).orderBy("age_months"))))
    reached = (earned.join(cohorts, keys).filter(F.col("earned") >= F.col("cohort_spend"))
               .groupBy(*keys).agg(F.min("age_months").alias("reached")))
    return (cohorts.join(reached, keys, "left")
            .select(*keys, "cohort_size", "cohort_spend",
                    F.when(F.col("cohort_spend") == 0, 0).otherwise(F.col("reached")).cast("int")
                    .alias("payback_age_months")))


def signups_by_month(customers: DataFrame) -> DataFrame:
    """Signups per signup month and their running total."""
    per_month = (dim_customer(customers).groupBy("signup_month")
                 .agg(F.count(F.lit(1)).alias("signups")))
    running = Window.orderBy("signup_month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_signups",
                                F.sum("signups").over(running).cast("bigint"))


def initial_plan_mix(customers: DataFrame) -> DataFrame:
    """Signups by initial plan (NULL and unknown ids kept) and their share."""
    per_plan = (dim_customer(customers).groupBy("initial_plan_id")
                .agg(F.count(F.lit(1)).alias("signups")))
    # Unknown ids are kept, so the groups are not bounded by the catalogue: the
    # total is a scalar over the groups (sharing their shuffle), not a window.
    total = per_plan.agg(F.sum("signups")).scalar()
    return per_plan.withColumn("share", ratio("signups", total))


def free_to_paid_conversion(customer_month: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers starting on a zero-price plan, and how many later pay, by start month."""
    rows = distinct_snapshot(customer_month)
    w = Window.partitionBy("customer_id").orderBy("month")
    start = F.first("month").over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_start = rows.withColumn("start_month", start)
    per_customer = with_start.groupBy("customer_id").agg(
        F.min("month").alias("start_month"),
        F.min_by("plan_id", "month").alias("start_plan_id"),
        F.min(F.when((F.col("mrr") > 0) & (F.col("month") > F.col("start_month")),
                     F.col("month"))).alias("paid_month"))
    priced = with_list_price(per_customer.withColumnRenamed("start_plan_id", "plan_id"), plans)
    free = priced.filter(F.col("monthly_price") == 0)
    return free.groupBy("start_month").agg(
        F.count(F.lit(1)).alias("free_starts"),
        F.count("paid_month").alias("converted"),
        F.avg(months_between("paid_month", "start_month")).alias("avg_months_to_convert"),
    ).select("start_month", "free_starts", "converted",
             ratio("converted", "free_starts").alias("conversion_rate"),
             "avg_months_to_convert")
