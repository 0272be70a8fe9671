"""Finer splits of the bridge's movement flows; each split adds up to its bridge flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import CHURN, CONTRACTION, EXPANSION, NEW, movement_type


def _sum_if(cond, value) -> F.Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast("bigint")


def new_mrr_split(fact: DataFrame) -> DataFrame:
    """New MRR per month split into first-time customers and returning customers.

    A New row that is not the customer's earliest row is a reactivation. The
    two MRR columns add up to the bridge's new_mrr.
    """
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("month_start")) == 1
    rows = fact.select("month_start", "mrr", "mrr_movement_type", first.alias("is_first"))
    is_new = F.col("mrr_movement_type") == NEW
    return rows.groupBy("month_start").agg(
        F.count_if(is_new & F.col("is_first")).alias("first_time_customers"),
        _sum_if(is_new & F.col("is_first"), F.col("mrr")).alias("first_time_mrr"),
        F.count_if(is_new & ~F.col("is_first")).alias("reactivated_customers"),
        _sum_if(is_new & ~F.col("is_first"), F.col("mrr")).alias("reactivated_mrr"))


def plan_change_split(history: DataFrame) -> DataFrame:
    """Expansion and contraction MRR per month, split by whether the plan changed.

    ``history`` is the distinct snapshot with previous-row columns. A plan
    change compares the row's plan with the previous row's (NULLs equal);
    the two parts of each flow add up to the bridge's flow.
    """
    prev = F.coalesce(F.col("prev_mrr_raw"), F.lit(0))
    label = movement_type(prev, F.col("mrr"))
    changed = ~F.col("plan_id").eqNullSafe(F.col("prev_plan_id"))
    delta = F.col("mrr") - prev
    rows = history.select(F.col("month").alias("month_start"), label.alias("label"),
                          changed.alias("changed"), delta.alias("delta"))
    exp, con = F.col("label") == EXPANSION, F.col("label") == CONTRACTION
    return rows.groupBy("month_start").agg(
        _sum_if(exp & F.col("changed"), F.col("delta")).alias("expansion_plan_change_mrr"),
        _sum_if(exp & ~F.col("changed"), F.col("delta")).alias("expansion_same_plan_mrr"),
        _sum_if(con & F.col("changed"), -F.col("delta")).alias("contraction_plan_change_mrr"),
        _sum_if(con & ~F.col("changed"), -F.col("delta")).alias("contraction_same_plan_mrr"))


PLAN_BRIDGE_FLOWS = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
                     "transfer_in_mrr", "transfer_out_mrr"]


def plan_bridge(history: DataFrame) -> DataFrame:
    """Monthly MRR bridge per plan, with transfers between plans.

    Each row counts for its plan, or for the previous row's plan when it has
    none (a cancellation row carries no plan, so its churn belongs to the plan
    that was left). Every flow is that of the bridge, so the plans add up to
    it. A customer who pays before and after a switch of plans transfers the
    previous MRR from the old plan to the new one, where the difference is
    expansion or contraction; churn belongs to the plan that was left. Opening MRR is the plan's ending MRR in the previous month
    present for that plan; rows are first reduced to one row per
    (month, plan, flow) with map-side aggregation.
    """
    prev = F.coalesce(F.col("prev_mrr_raw"), F.lit(0))
    plan = F.coalesce(F.col("plan_id"), F.col("prev_plan_id"))
    switched = ((prev > 0) & (F.col("mrr") > 0) & F.col("prev_plan_id").isNotNull()
                & (plan != F.col("prev_plan_id")))
    label = movement_type(prev, F.col("mrr"))
    rows = history.select(
        F.col("month").alias("month_start"), plan.alias("plan"),
        F.col("prev_plan_id"), switched.alias("switched"), label.alias("label"),
        prev.alias("prev"), F.col("mrr"), (F.col("mrr") - prev).alias("delta"))
    into = rows.groupBy("month_start", F.col("plan").alias("plan_id")).agg(
        F.sum("mrr").cast("bigint").alias("ending_mrr"),
        F.count_if(F.col("mrr") > 0).alias("active_customers"),
        _sum_if(F.col("label") == NEW, F.col("mrr")).alias("new_mrr"),
        _sum_if(F.col("label") == EXPANSION, F.col("delta")).alias("expansion_mrr"),
        _sum_if(F.col("label") == CONTRACTION, -F.col("delta")).alias("contraction_mrr"),
        _sum_if(F.col("switched"), F.col("prev")).alias("transfer_in_mrr"))
    left = F.coalesce("prev_plan_id", "plan")
    out_of = (rows.filter(F.col("switched") | (F.col("label") == CHURN))
              .groupBy("month_start", left.alias("plan_id"))
              .agg(_sum_if(F.col("label") == CHURN, F.col("prev")).alias("churned_mrr"),
                   _sum_if(F.col("switched"), F.col("prev")).alias("transfer_out_mrr")))
    flows = (into.join(out_of, ["month_start", "plan_id"], "full")
             .na.fill(0, ["ending_mrr", "active_customers", *PLAN_BRIDGE_FLOWS]))
    by_plan = Window.partitionBy("plan_id").orderBy("month_start")
    beginning = F.coalesce(F.lag("ending_mrr").over(by_plan), F.lit(0)).cast("bigint")
    calculated = (F.col("beginning_mrr") + F.col("new_mrr") + F.col("expansion_mrr")
                  - F.col("contraction_mrr") - F.col("churned_mrr")
                  + F.col("transfer_in_mrr") - F.col("transfer_out_mrr"))
    return (flows.withColumn("beginning_mrr", beginning)
            .withColumn("bridge_diff", F.col("ending_mrr") - calculated)
            .select("month_start", "plan_id", F.col("active_customers").cast("bigint"),
                    "beginning_mrr", *PLAN_BRIDGE_FLOWS, "ending_mrr", "bridge_diff"))


def movement_patterns(fact: DataFrame, length: int = 3, months: int = 3) -> DataFrame:
    """How often each sequence of ``length`` movements of a paying customer is followed by churn within ``months``.

    A sequence is a customer's paying row and the rows before it, holes not filled. It counts if its outcome is
    known, that is if ``months`` months follow it in the data. Churn needs a zero row: who vanishes has not churned.
    """
    month = (F.year("month_start") * 12 + F.month("month_start")).alias("month")
    rows = fact.select("customer_id", month, "mrr", F.col("mrr_movement_type").alias("label"))
    history = Window.partitionBy("customer_id").orderBy("month")
    labels = F.array(*(F.lag("label", k).over(history) for k in reversed(range(length))))
    churns = F.count_if(F.col("label") == CHURN).over(history.rangeBetween(1, months))
    latest = rows.agg((F.max("month") - months).alias("last_known"))
    return (rows.withColumns({"labels": labels, "churns": churns}).crossJoin(F.broadcast(latest))
            .filter((F.col("mrr") > 0) & F.col("labels")[0].isNotNull() & (F.col("month") <= F.col("last_known")))
            .groupBy(F.array_join("labels", " > ").alias("pattern"))
            .agg(F.count("*").alias("occurrences"), F.count_if(F.col("churns") > 0).alias("churned"))
            .withColumn("churn_share", F.col("churned") / F.col("occurrences")))
