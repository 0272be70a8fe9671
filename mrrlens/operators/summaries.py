"""Month-level summaries and reports derived from the bridge and the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import add_months, ratio
from mrrlens.functions.joins import PER_MONTH, PLAN_CATALOGUE, broadcast_bounded
from mrrlens.operators.fact import distinct_snapshot
from mrrlens.operators.reports import customer_counts


def monthly_summary(customer_month: DataFrame) -> DataFrame:
    """Distinct paying customers and total MRR per month, from rows as delivered.

    Repeats are kept for the MRR total; the distinct count ignores them.
    """
    paying_customer = F.when(F.col("mrr") > 0, F.col("customer_id"))
    return customer_month.groupBy("month").agg(
        F.count_distinct(paying_customer).alias("active_customers"),
        F.sum("mrr").cast("bigint").alias("total_mrr"))


def first_months(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest months, ascending."""
    return summary.orderBy("month").limit(n)


def last_months(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest months, still in ascending order."""
    return summary.orderBy(F.desc("month")).limit(n).orderBy("month")


def kpi_summary(bridge: DataFrame, retention: DataFrame) -> DataFrame:
    """One row of headline figures; all NULL on empty input."""
    monthly = bridge.join(retention, "month_start", "full")
    return monthly.agg(
        F.min_by("active_customers", "month_start").alias("first_active_customers"),
        F.max_by("active_customers", "month_start").alias("last_active_customers"),
        F.max_by("ending_mrr", "month_start").alias("last_mrr"),
        F.avg("logo_retention_rate").alias("avg_logo_retention"),
        F.avg("nrr").alias("avg_nrr"))


def quick_ratio(bridge: DataFrame) -> DataFrame:
    """Net new MRR and gained over lost MRR per month."""
    gained = F.col("new_mrr") + F.col("expansion_mrr")
    lost = F.col("contraction_mrr") + F.col("churned_mrr")
    return bridge.select("month_start", (gained - lost).alias("net_new_mrr"),
                         ratio(gained, lost).alias("quick_ratio"))


def mrr_trend(bridge: DataFrame, fact: DataFrame) -> DataFrame:
    """Month-over-month MRR growth and a rolling three-month churn rate."""
    counts = customer_counts(fact, "month_start").select(
        "month_start", "churned_customers", "beginning_active_customers")
    w = Window.orderBy("month_start")
    last3 = w.rowsBetween(-2, 0)
    rows = bridge.select("month_start", "ending_mrr").join(counts, "month_start")
    return rows.select(
        "month_start", "ending_mrr",
        (ratio("ending_mrr", F.lag("ending_mrr").over(w)) - 1).alias("mom_growth"),
        F.sum("churned_customers").over(last3).cast("bigint").alias("churned_customers_3m"),
        F.sum("beginning_active_customers").over(last3).cast("bigint")
        .alias("beginning_active_3m"),
    ).withColumn("churn_rate_3m", ratio("churned_customers_3m", "beginning_active_3m"))


def _roll_up(bridge: DataFrame, period_type: str, period_start=None) -> DataFrame:
    """Sum the flows per period; opening from its first month, closing from its last.

    Without ``period_start`` the whole bridge is one period starting at its
    earliest month (and an empty bridge gives no row).
    """
    flows = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    keys = [] if period_start is None else [period_start.alias("period_start")]
    start = [] if period_start is not None else [F.min("month_start").alias("period_start")]
    rolled = bridge.groupBy(*keys).agg(
        *start,
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min_by("beginning_mrr", "month_start").alias("beginning_mrr"),
        *[F.sum(c).cast("bigint").alias(c) for c in flows],
        F.max_by("ending_mrr", "month_start").alias("ending_mrr"),
    )
    return rolled.filter(F.col("months") > 0).select(F.lit(period_type).alias("period_type"), "*")


def quarterly_bridge(bridge: DataFrame) -> DataFrame:
    """The bridge rolled up to calendar quarters, years and the whole span."""
    parts = [_roll_up(bridge, "quarter", F.trunc("month_start", "quarter")),
             _roll_up(bridge, "year", F.trunc("month_start", "year")),
             _roll_up(bridge, "all")]
    cols = ["period_type", "period_start", "months", "beginning_mrr", "new_mrr",
            "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr"]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])


def arr_by_year(bridge: DataFrame) -> DataFrame:
    """ARR at each year's last reported month and its growth on the previous year."""
    yearly = bridge.groupBy(F.year("month_start").alias("year")).agg(
        F.max("month_start").alias("last_month"),
        F.max_by("active_customers", "month_start").alias("paying_customers"),
        (F.max_by("ending_mrr", "month_start") * 12).cast("bigint").alias("arr"))
    w = Window.orderBy("year")
    prev_arr = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("arr").over(w))
    return yearly.select("year", "last_month", "paying_customers", "arr",
                         (ratio("arr", prev_arr) - 1).alias("arr_growth"))


def movement_counts(fact: DataFrame) -> DataFrame:
    """Rows, MRR change and MRR per month and movement label."""
    return fact.groupBy("month_start", F.col("mrr_movement_type").alias("movement")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("mrr_delta").cast("bigint").alias("mrr_delta_sum"),
        F.sum("mrr").cast("bigint").alias("mrr_sum"))


def plan_mix(fact: DataFrame) -> DataFrame:
    """Paying customers and MRR per month and plan, with each plan's customer share."""
    per_plan = (fact.filter(F.col("mrr") > 0)
                .groupBy("month_start", "plan_id").agg(
                    F.count(F.lit(1)).alias("active_customers"),
                    F.sum("mrr").cast("bigint").alias("mrr")))
    totals = per_plan.groupBy("month_start").agg(F.sum("active_customers").alias("paying"))
    return (per_plan.join(broadcast_bounded(totals, PER_MONTH), "month_start")
            .withColumn("customer_share", ratio("active_customers", "paying"))
            .drop("paying"))


def price_variance(customer_month: DataFrame, plans: DataFrame) -> DataFrame:
    """Billed MRR against list price per month and plan: discount and deviating rows."""
    rows = (distinct_snapshot(customer_month).filter(F.col("mrr") > 0)
            .join(broadcast_bounded(plans.select("plan_id", "monthly_price"), PLAN_CATALOGUE), "plan_id"))
    mrr, price = F.col("mrr"), F.col("monthly_price")
    return (rows.groupBy(F.col("month").alias("month_start"), "plan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(mrr).cast("bigint").alias("billed_mrr"),
        F.sum(price).cast("bigint").alias("list_mrr"),
        F.count_if(mrr < price).alias("rows_below_list"),
        F.count_if(mrr > price).alias("rows_above_list"))
        .withColumn("discount", F.col("list_mrr") - F.col("billed_mrr"))
        .select("month_start", "plan_id", "rows", "billed_mrr", "list_mrr", "discount",
                "rows_below_list", "rows_above_list"))


def trailing_nrr_12m(customer_month: DataFrame) -> DataFrame:
    """Year-over-year net and gross retention of customers paying 12 months earlier.

    Each customer's row a year on is looked up in the order of their months, so every
    row is held once and no month is a hot key. Months without rows a year earlier are left out.
    """
    def year_on(value: str, partition: str = "") -> F.Column:
        return F.expr(f"max({value}) OVER ({partition} ORDER BY month RANGE BETWEEN INTERVAL '12' MONTH FOLLOWING "
                      "AND INTERVAL '12' MONTH FOLLOWING)")

    rows = (customer_month.filter("mrr IS NOT NULL").groupBy("customer_id", "month").agg(F.max("mrr").alias("mrr"))
            .select("month", "mrr", F.coalesce(year_on("mrr", "PARTITION BY customer_id"), F.lit(0)).alias("now")))
    paid = F.col("mrr") > 0

    def total(value):
        return F.coalesce(F.sum(F.when(paid, value)), F.lit(0)).cast("bigint")

    months = rows.groupBy("month").agg(
        F.count_if(paid).alias("base_customers"), total(F.col("mrr")).alias("base_mrr"),
        total(F.col("now")).alias("current_mrr"),
        total(F.greatest(F.least("mrr", "now"), F.lit(0))).alias("retained_capped_mrr"))
    # One row per month from here on.
    return (months.withColumn("month_start", year_on("month")).filter("month_start IS NOT NULL")
        .select("month_start", "base_customers", "base_mrr", "current_mrr", "retained_capped_mrr",
                ratio("current_mrr", "base_mrr").alias("nrr_12m"),
                ratio("retained_capped_mrr", "base_mrr").alias("grr_12m")))
