"""Why and when reported MRR changed: causes of corrections, revisions over time, bridge gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import (
    CHURN,
    CONTRACTION,
    EXPANSION,
    NEW,
    OTHER,
    months_between,
)
from mrrlens.functions.joins import PER_MONTH, broadcast_bounded
from mrrlens.operators.corrections import KEY, winning_changes
from mrrlens.operators.fact import distinct_snapshot

DAY_MICROS = 86_400_000_000


def paying(mrr: str) -> Column:
    return (F.col(mrr) > 0).cast("bigint")


def restatement_by_cause(customer_month: DataFrame, changes: DataFrame,
                         reasons: DataFrame) -> DataFrame:
    """Each month's change of MRR and paying customers through corrections, by noted reason.

    A corrected row takes the reason of its winning change; without one it is ``unknown``.
    """
    noted = F.lower(F.regexp_replace("reason", r"(?U)^\s+|\s+$", ""))
    cause = (reasons.groupBy("change_id").agg(F.max("reason").alias("reason"))
             .select("change_id", F.when(noted != "", noted).alias("reason")))
    old = distinct_snapshot(customer_month).select(*KEY, F.col("mrr").alias("old"))
    rows = (winning_changes(changes).join(old, KEY, "left").join(cause, "change_id", "left")
            .withColumns({"old": F.coalesce("old", F.lit(0)), "new": F.coalesce("mrr", F.lit(0)),
                          "reason": F.coalesce("reason", F.lit("unknown"))}))
    return (rows.groupBy(F.col("month").alias("month_start"), "reason")
            .agg(F.count(F.lit(1)).alias("corrected_rows"),
                 F.sum(F.col("new").cast("bigint") - F.col("old")).alias("mrr_change"),
                 F.sum(paying("new") - paying("old")).alias("paying_change")))


def months_until_known(month: str, loaded_at: str) -> Column:
    """Full months after ``month``'s close by which a change loaded at that time is known.

    0 is the end of the month itself; a change at the very start of a month counts
    as known then. Epoch arithmetic keeps the session's time zone out of it.
    """
    before = F.floor((F.unix_micros(loaded_at) - 1) / DAY_MICROS).cast("int")
    return F.greatest(months_between(F.date_from_unix_date(before), month), F.lit(0))


def mrr_revision_history(customer_month: DataFrame, changes: DataFrame) -> DataFrame:
    """Each month's MRR and paying customers as known k months after its close.

    Every change moves its month's sums from the first close at which it is
    known; the versions of a row follow each other in the order in which they win.
    """
    original = distinct_snapshot(customer_month).select(*KEY, F.col("mrr").alias("original"))
    versions = Window.partitionBy(*KEY).orderBy("loaded_at", "change_id")
    steps = (changes.join(original, KEY, "left")
             .withColumn("new", F.coalesce("mrr", F.lit(0)))
             .withColumn("old", F.coalesce(F.lag("new").over(versions), "original", F.lit(0)))
             .select("month", months_until_known("month", "loaded_at").alias("k"),
                     (F.col("new").cast("bigint") - F.col("old")).alias("mrr"),
                     (paying("new") - paying("old")).alias("customers")))
    start = original.select("month", F.lit(0).alias("k"), F.col("original").cast("bigint").alias("mrr"),
                            paying("original").alias("customers"))
    moved = (start.unionByName(steps).groupBy("month", "k")
             .agg(F.sum("mrr").alias("mrr"), F.sum("customers").alias("customers")))
    latest = changes.agg(F.max("loaded_at").alias("latest"))
    last = F.coalesce(months_until_known("month", "latest"), F.lit(0))
    # From here on the tables hold one row per month, or per month and close.
    grid = (moved.select("month").distinct().join(broadcast_bounded(latest, PER_MONTH))
            .select("month", F.explode(F.sequence(F.lit(0), last)).alias("k")))
    upto = Window.partitionBy("month").orderBy("k")
    return (grid.join(moved, ["month", "k"], "left").na.fill(0, ["mrr", "customers"])
            .select(F.col("month").alias("month_start"), F.col("k").alias("months_after_close"),
                    F.sum("mrr").over(upto).alias("ending_mrr"),
                    F.sum("customers").over(upto).alias("paying_customers"),
                    F.when(F.col("k") > 0, F.col("mrr")).alias("revision")))


def bridge_gap_causes(fact: DataFrame) -> DataFrame:
    """Customers behind each month's reconciliation gap: ``missing``, ``credit`` or ``returned``."""
    every = Window.orderBy("month_start")
    # One row per month.
    months = fact.select("month_start").distinct().select(
        "month_start", F.lag("month_start").over(every).alias("month_before"),
        F.lead("month_start").over(every).alias("month_after"))
    own = Window.partitionBy("customer_id").orderBy("month_start")
    rows = (fact.select("customer_id", "month_start", "mrr", "prev_mrr", "mrr_delta", "mrr_movement_type",
                        F.lag("month_start").over(own).alias("row_before"),
                        F.lead("month_start").over(own).alias("row_after"))
            .join(broadcast_bounded(months, PER_MONTH), "month_start"))
    label = F.col("mrr_movement_type")
    flow = F.when(label == NEW, F.col("mrr")).when(
        label.isin(EXPANSION, CONTRACTION, CHURN), F.col("mrr_delta")).otherwise(0)
    opening = F.when(F.col("row_before") == F.col("month_before"), F.col("prev_mrr")).otherwise(0)
    present = rows.select("month_start", "customer_id",
                          F.when(label == OTHER, "credit").otherwise("returned").alias("cause"),
                          (F.col("mrr").cast("bigint") - opening - flow).alias("gap"))
    gone = F.col("month_after").isNotNull() & ~F.col("row_after").eqNullSafe(F.col("month_after"))
    missing = rows.filter(gone).select(F.col("month_after").alias("month_start"), "customer_id",
                                       F.lit("missing").alias("cause"),
                                       (-F.col("mrr").cast("bigint")).alias("gap"))
    return present.unionByName(missing).filter("gap <> 0")
