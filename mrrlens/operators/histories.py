"""Per-customer histories: previous/next rows, spells, reactivations and summaries.

Every operator here runs on windows partitioned by customer_id. A customer
holds at most one row per month, so no window partition grows with the data;
consecutive windows and the per-customer aggregates that follow reuse the same
hash partitioning and need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import CHURN, NEW, months_between, ratio
from mrrlens.functions.joins import PLAN_CATALOGUE, broadcast_bounded
from mrrlens.operators.fact import distinct_snapshot


def latest_month(customer_month: DataFrame):
    """The latest snapshot month as a scalar subquery: one scan of the month column."""
    return customer_month.agg(F.max("month")).scalar()


def _by_customer() -> Window:
    return Window.partitionBy("customer_id").orderBy("month")


def row_history(customer_month: DataFrame) -> DataFrame:
    """Distinct snapshot rows with the neighbouring rows' month, MRR and plan.

    Adds prev_month, prev_mrr_raw (NULL on a first row), prev_plan_id,
    next_month, next_mrr and row_index (1 for a customer's earliest row).
    """
    w = _by_customer()
    return (distinct_snapshot(customer_month)
            .select("customer_id", "month", "plan_id", "mrr",
                    F.lag("month").over(w).alias("prev_month"),
                    F.lag("mrr").over(w).alias("prev_mrr_raw"),
                    F.lag("plan_id").over(w).alias("prev_plan_id"),
                    F.lead("month").over(w).alias("next_month"),
                    F.lead("mrr").over(w).alias("next_mrr"),
                    F.row_number().over(w).alias("row_index")))


def customer_revenue_summary(fact: DataFrame) -> DataFrame:
    """One row per billed customer: span, paying months, revenue, churns, returns."""
    mt = F.col("mrr_movement_type")
    first_label = F.min_by(mt, "month_start")
    return (fact.groupBy("customer_id").agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("mrr") > 0).alias("paying_months"),
        F.sum("mrr").cast("bigint").alias("lifetime_revenue"),
        F.count_if(mt == CHURN).alias("churn_events"),
        (F.count_if(mt == NEW) - F.when(first_label == NEW, 1).otherwise(0))
        .cast("bigint").alias("reactivations"),
        F.max_by("mrr", "month_start").alias("current_mrr"),
        F.max("mrr").alias("max_mrr")))


def subscription_spells(history: DataFrame) -> DataFrame:
    """Maximal runs of paying rows in consecutive calendar months (islands).

    A run's id is the month index minus the row's rank among the customer's
    paying rows: constant exactly while months are consecutive.
    """
    paying = history.filter(F.col("mrr") > 0)
    month_index = F.year("month") * 12 + F.month("month")
    island = month_index - F.row_number().over(_by_customer())
    spells = (paying.withColumn("island", island)
              .groupBy("customer_id", "island").agg(
                  F.min("month").alias("spell_start"),
                  F.max("month").alias("spell_end"),
                  F.count(F.lit(1)).cast("int").alias("months"),
                  F.min_by("mrr", "month").alias("start_mrr"),
                  F.max_by("mrr", "month").alias("end_mrr"),
                  F.max_by("next_month", "month").alias("next_month")))
    end_reason = (F.when(F.col("next_month").isNull(), "open")
                  .when(months_between("next_month", "spell_end") == 1, "zero_row")
                  .otherwise("gap"))
    return spells.select("customer_id", "spell_start", "spell_end", "months",
                         end_reason.alias("end_reason"), "start_mrr", "end_mrr")


def plan_spells(history: DataFrame) -> DataFrame:
    """Runs of consecutive rows on the same non-NULL plan, as validity intervals."""
    plan, prev = F.col("plan_id"), F.col("prev_plan_id")
    starts = plan.isNotNull() & (prev.isNull() | (prev != plan) | (F.col("row_index") == 1))
    run = F.sum(F.when(starts, 1).otherwise(0)).over(
        _by_customer().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (history.withColumn("run", run)
            .filter(plan.isNotNull())
            .groupBy("customer_id", "run").agg(
                F.first("plan_id").alias("plan_id"),
                F.min("month").alias("valid_from"),
                F.max_by("next_month", "month").alias("valid_to"),
                F.count(F.lit(1)).alias("rows"))
            .select("customer_id", "plan_id", "valid_from", "valid_to", "rows"))


def reactivations(fact: DataFrame) -> DataFrame:
    """Returns to paying after a zero row: when, how long away, MRR before and after."""
    w = Window.partitionBy("customer_id").orderBy("month_start")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    paying_month = F.when(F.col("mrr") > 0, F.col("month_start"))
    paying_mrr = F.when(F.col("mrr") > 0, F.col("mrr"))
    rows = fact.select(
        "customer_id", "month_start", "mrr", "mrr_movement_type",
        F.row_number().over(w).alias("row_index"),
        F.last(paying_month, ignorenulls=True).over(earlier).alias("last_paying_month"),
        F.last(paying_mrr, ignorenulls=True).over(earlier).alias("prior_mrr"))
    return (rows.filter((F.col("mrr_movement_type") == NEW) & (F.col("row_index") > 1))
            .select("customer_id", F.col("month_start").alias("reactivated_month"),
                    "last_paying_month",
                    months_between("month_start", "last_paying_month").alias("months_away"),
                    F.col("mrr").alias("returned_mrr"), "prior_mrr"))


def plan_transitions(history: DataFrame, plans: DataFrame) -> DataFrame:
    """Moves between plans over consecutive paying rows, labelled by list price."""
    pairs = (history.filter((F.col("mrr") > 0) & (F.col("prev_mrr_raw") > 0))
             .groupBy(F.col("prev_plan_id").alias("from_plan_id"),
                      F.col("plan_id").alias("to_plan_id"))
             .agg(F.count(F.lit(1)).alias("transitions")))
    price = plans.select("plan_id", "monthly_price")
    from_price = broadcast_bounded(price.withColumnsRenamed(
        {"plan_id": "from_plan_id", "monthly_price": "from_price"}), PLAN_CATALOGUE)
    to_price = broadcast_bounded(price.withColumnsRenamed(
        {"plan_id": "to_plan_id", "monthly_price": "to_price"}), PLAN_CATALOGUE)
    labelled = pairs.join(from_price, "from_plan_id", "left").join(to_price, "to_plan_id", "left")
    change = (F.when(F.col("from_price").isNull() | F.col("to_price").isNull(), F.lit(None))
              .when(F.col("to_price") > F.col("from_price"), "upgrade")
              .when(F.col("to_price") < F.col("from_price"), "downgrade")
              .otherwise("unchanged"))
    return labelled.select("from_plan_id", "to_plan_id", "transitions",
                           change.cast("string").alias("change_type"))


def lifecycle_rates(history: DataFrame, plans: DataFrame) -> DataFrame:
    """Whole-history churn rate, plan change rate and upgrade share."""
    price = plans.select("plan_id", "monthly_price")
    rows = (history
            .join(broadcast_bounded(price, PLAN_CATALOGUE), "plan_id", "left")
            .join(broadcast_bounded(price.withColumnsRenamed(
                {"plan_id": "prev_plan_id", "monthly_price": "prev_price"}), PLAN_CATALOGUE),
                "prev_plan_id", "left"))
    prev_mrr = F.coalesce(F.col("prev_mrr_raw"), F.lit(0))
    existing = prev_mrr > 0
    retained = existing & (F.col("mrr") > 0)
    changed = retained & ~F.col("prev_plan_id").eqNullSafe(F.col("plan_id"))
    upgrade = changed & (F.col("monthly_price") > F.col("prev_price"))
    counts = rows.agg(
        F.count_if(existing).alias("existing_months"),
        F.count_if(existing & (F.col("mrr") == 0)).alias("churn_months"),
        F.count_if(retained).alias("retained_months"),
        F.count_if(changed).alias("plan_changes"),
        F.count_if(upgrade).alias("upgrades"))
    return counts.select(
        "existing_months", "churn_months",
        ratio("churn_months", "existing_months").alias("churn_rate"),
        "retained_months", "plan_changes",
        ratio("plan_changes", "retained_months").alias("plan_change_rate"),
        "upgrades", ratio("upgrades", "plan_changes").alias("upgrade_share"))


def first_paying_spell(spells: DataFrame) -> DataFrame:
    """Each customer's earliest spell."""
    return (spells.groupBy("customer_id")
            .agg(F.min_by(F.struct("spell_start", "months", "end_reason"), "spell_start")
                 .alias("s"))
            .select("customer_id", "s.*"))


def survival_curve(spells: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of first paying spells by tenure in months.

    Spells ending in a zero row are events; open spells and spells ending in
    a hole are censored. Spells are first reduced to counts per length (at
    most one row per possible tenure), then the curve is a running product.
    """
    first = first_paying_spell(spells)
    by_length = first.groupBy(F.col("months").alias("age_months")).agg(
        F.count(F.lit(1)).alias("ending_here"),
        F.count_if(F.col("end_reason") == "zero_row").alias("events"))
    ages = (by_length.agg(F.max("age_months").alias("longest"))
            .select(F.explode(F.sequence(F.lit(1), "longest")).alias("age_months")))
    per_age = (ages.join(by_length, "age_months", "left")
               .na.fill(0, ["ending_here", "events"]))
    # Spells at risk at age a are those of length >= a: a running sum from the top.
    from_top = Window.orderBy(F.desc("age_months")).rowsBetween(Window.unboundedPreceding, 0)
    per_age = per_age.withColumn("at_risk", F.sum("ending_here").over(from_top).cast("bigint"))
    factor = F.when(F.col("at_risk") > 0, 1 - F.col("events") / F.col("at_risk")).otherwise(1.0)
    running = Window.orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    return per_age.select("age_months", "at_risk", F.col("events").cast("bigint"),
                          F.product(factor).over(running).alias("survival"))
