"""Late corrections to the customer-month snapshot: merge, as-of, diff and impact.

Merge rule: per (customer_id, month) the change with the latest ``loaded_at``
wins, ties going to the larger ``change_id``; a winning delete removes the
row, a winning upsert replaces or adds it. The winner is the maximum of a
(loaded_at, change_id, ...) struct, an ordinary aggregate with map-side
partial aggregation, so repeated deliveries collapse before the shuffle and
the rule is independent of arrival order and batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrlens.operators.fact import distinct_snapshot

KEY = ["customer_id", "month"]
SNAPSHOT_COLUMNS = ["customer_id", "month", "plan_id", "mrr"]


def winning_changes(changes: DataFrame) -> DataFrame:
    """One row per corrected key: the winning change's op, plan_id, mrr and version."""
    version = F.struct("loaded_at", "change_id", "op", "plan_id", "mrr")
    return (changes.groupBy(*KEY).agg(F.max(version).alias("w"))
            .select(*KEY, F.col("w.loaded_at").alias("loaded_at"),
                    F.col("w.change_id").alias("change_id"), F.col("w.op").alias("op"),
                    F.col("w.plan_id").alias("plan_id"), F.col("w.mrr").alias("mrr")))


def apply_changes(snapshot: DataFrame, winners: DataFrame) -> DataFrame:
    """Snapshot (one row per key) with winning changes applied.

    Both sides are already hash-partitioned on the key by their aggregates, so
    the full outer join adds no exchange. The few winners are hashed, so the
    snapshot is neither sorted nor held for the join.
    """
    s = snapshot.select(*KEY, F.col("plan_id").alias("s_plan"), F.col("mrr").alias("s_mrr"))
    w = winners.select(*KEY, "op", F.col("plan_id").alias("w_plan"), F.col("mrr").alias("w_mrr"))
    joined = s.join(w.hint("shuffle_hash"), KEY, "full")
    changed = F.col("op").isNotNull()
    return (joined.filter(~changed | (F.col("op") != "delete"))
            .select(*KEY,
                    F.when(changed, F.col("w_plan")).otherwise(F.col("s_plan")).alias("plan_id"),
                    F.when(changed, F.col("w_mrr")).otherwise(F.col("s_mrr")).cast("int")
                    .alias("mrr")))


def merge_changes(customer_month: DataFrame, changes: DataFrame,
                  keep: Column | None = None) -> DataFrame:
    """Corrected snapshot; ``keep`` optionally restricts which changes count."""
    if keep is not None:
        changes = changes.filter(keep)
    return apply_changes(distinct_snapshot(customer_month), winning_changes(changes))


def merge_by_customer(customer_month: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``merge_changes``, dealt and sorted by customer and month with a single shuffle.

    Delivered rows are the oldest version of their key, so one grouping finds the valid version of all.
    """
    version = ["loaded_at", "change_id", "op", "plan_id", "mrr"]
    rows = (customer_month.select(*SNAPSHOT_COLUMNS)
            .unionByName(changes.select(*KEY, *version), allowMissingColumns=True).repartition("customer_id"))
    return (rows.groupBy(*KEY).agg(F.max(F.struct(*version)).alias("w"))
            .filter("w.op IS NULL OR w.op <> 'delete'")
            .select(*KEY, "w.plan_id", F.col("w.mrr").cast("int").alias("mrr")))


def snapshot_as_of(customer_month: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The snapshot as known at ``as_of``: only changes loaded by then apply."""
    return merge_changes(customer_month, changes, F.col("loaded_at") <= F.lit(as_of))


def delay_micros(month: str = "month", loaded_at: str = "loaded_at") -> Column:
    """Microseconds from 00:00 UTC on the first day of the next month to arrival.

    Computed from epoch days and epoch microseconds, so the session time zone
    plays no part.
    """
    month_end = F.unix_date(F.add_months(F.col(month), 1)).cast("bigint") * 86_400_000_000
    return F.unix_micros(loaded_at) - month_end


def closed_books_snapshot(customer_month: DataFrame, changes: DataFrame,
                          grace_days: int = 30) -> DataFrame:
    """Corrected snapshot ignoring changes that arrive after the books close."""
    on_time = delay_micros() <= grace_days * 86_400_000_000
    return merge_changes(customer_month, changes, on_time)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots (one row per key each)."""
    o = old.select(*KEY, F.col("plan_id").alias("old_plan_id"), F.col("mrr").alias("old_mrr"),
                   F.lit(True).alias("in_old"))
    n = new.select(*KEY, F.col("plan_id").alias("new_plan_id"), F.col("mrr").alias("new_mrr"),
                   F.lit(True).alias("in_new"))
    joined = o.join(n, KEY, "full")
    kind = (F.when(F.col("in_old").isNull(), "inserted")
            .when(F.col("in_new").isNull(), "deleted")
            .when(~F.col("old_plan_id").eqNullSafe(F.col("new_plan_id"))
                  | ~F.col("old_mrr").eqNullSafe(F.col("new_mrr")), "updated"))
    return (joined.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
            .select(*KEY, "change_type", "old_plan_id", "new_plan_id", "old_mrr", "new_mrr"))


def restatement_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month: ending MRR and paying customers before and after corrections."""
    b = before.select("month_start", F.col("ending_mrr").alias("ending_mrr_before"),
                      F.col("active_customers").alias("active_before"))
    a = after.select("month_start", F.col("ending_mrr").alias("ending_mrr_after"),
                     F.col("active_customers").alias("active_after"))
    cols = ["ending_mrr_before", "ending_mrr_after", "active_before", "active_after"]
    joined = b.join(a, "month_start", "full").na.fill(0, cols)
    return joined.select("month_start", "ending_mrr_before", "ending_mrr_after",
                         (F.col("ending_mrr_after") - F.col("ending_mrr_before"))
                         .alias("mrr_change"), "active_before", "active_after")


def changes_lateness(changes: DataFrame) -> DataFrame:
    """How long after its month ends each change arrives, per corrected month."""
    once = changes.dropDuplicates(["change_id"])
    delay = delay_micros() / 86_400_000_000.0
    return (once.withColumn("delay_days", delay).groupBy("month").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("delay_days") <= 7).alias("within_7_days"),
        F.count_if(F.col("delay_days") <= 30).alias("within_30_days"),
        F.count_if(F.col("delay_days") > 30).alias("later"),
        F.max("delay_days").alias("max_delay_days")))
