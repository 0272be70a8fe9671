"""What was known at each monthly closing: reports as first published and amounts to settle.

Corrections count from the first closing at or after their arrival; of those between two
closings only the last for a customer-month matters, so they collapse before any shuffle.
Closings are told by epoch arithmetic, which keeps the session's time zone out of it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import add_months, movement_type
from mrrlens.operators.corrections import KEY
from mrrlens.operators.fact import distinct_snapshot
from mrrlens.operators.reports import bridge_flows

DAY_MICROS = 86_400_000_000
# Delivered rows were known before any closing.
ALWAYS = date(1600, 1, 1)


def month_before(days: int = 0) -> Column:
    """The latest month to begin before the change's arrival less ``days`` days."""
    last_moment = F.unix_micros("loaded_at") - days * DAY_MICROS - 1
    return F.trunc(F.date_from_unix_date(F.floor(last_moment / DAY_MICROS).cast("int")), "month")


def known_mrr(changes: DataFrame, closing: Column) -> DataFrame:
    """Each corrected customer-month's state after every closing: ``(customer_id, month, closing, deleted, mrr)``."""
    latest = F.max(F.struct("loaded_at", "change_id", (F.col("op") == "delete").alias("deleted"), "mrr"))
    return (changes.groupBy(*KEY, closing.alias("closing")).agg(latest.alias("w"))
            .select(*KEY, "closing", "w.deleted", F.coalesce("w.mrr", F.lit(0)).alias("mrr")))


def settlement_run() -> Column:
    """Day of the first settlement run at or after a change's arrival; runs begin each month at 00:00 UTC."""
    return add_months(month_before(), 1)


def settlement_amounts(customer_month: DataFrame, changes: DataFrame) -> DataFrame:
    """What each run bills (positive) or credits a customer: ``(run_date, customer_id, amount)``.

    The amount is the change of all the customer's MRR since the run before; customers whose total
    has not changed have no row. Deleted rows and missing MRR count as 0.
    """
    delivered = distinct_snapshot(customer_month).select(*KEY, F.col("mrr").alias("delivered"))
    in_order = Window.partitionBy(*KEY).orderBy("closing")
    new = F.when(F.col("deleted"), 0).otherwise(F.col("mrr")).cast("bigint")
    before = F.coalesce(F.lag("new").over(in_order), "delivered", F.lit(0))
    return (known_mrr(changes, settlement_run()).withColumn("new", new).join(delivered, KEY, "left")
            .select(F.col("closing").alias("run_date"), "customer_id", (F.col("new") - before).alias("step"))
            .groupBy("run_date", "customer_id").agg(F.sum("step").alias("amount")).filter("amount <> 0"))


def known_spans(customer_month: DataFrame, changes: DataFrame, grace_days: int) -> DataFrame:
    """Every state of a customer-month with the reports that know it, from ``since`` to before ``until``.

    A report is named for its month and made ``grace_days`` days after that month's end.
    """
    delivered = distinct_snapshot(customer_month).select(
        *KEY, F.lit(ALWAYS).alias("closing"), F.lit(False).alias("deleted"), F.coalesce("mrr", F.lit(0)).alias("mrr"))
    in_order = Window.partitionBy(*KEY).orderBy("closing")
    # Rows dealt by customer serve this window and those over the customer's months later.
    return (delivered.unionByName(known_mrr(changes, month_before(grace_days))).repartition("customer_id")
            .withColumn("until", F.lead("closing").over(in_order)).filter(~F.col("deleted"))
            .select(*KEY, F.col("closing").alias("since"), "until", "mrr"))


def opening_balances(spans: DataFrame, last: date) -> DataFrame:
    """MRR of the month before each report's, as that report knows it: ``(month_start, beginning_mrr)``."""
    moves = F.array(*(F.struct(F.col(at).alias("at"), (sign * F.col("mrr").cast("bigint")).alias("mrr"),
                               F.lit(sign).alias("rows")) for at, sign in (("since", 1), ("until", -1))))
    # One row per month and report from here on.
    steps = (spans.select("month", F.inline(moves)).filter("at IS NOT NULL").groupBy("month", "at")
             .agg(F.sum("mrr").alias("mrr"), F.sum("rows").alias("rows")))
    first = F.greatest("at", add_months("month", 1))
    reports = F.when(first <= F.lit(last), F.sequence(first, F.lit(last), F.expr("interval 1 month")))
    return (steps.withColumn("month_start", F.explode(reports)).groupBy("month_start", "month")
            .agg(F.sum("mrr").alias("mrr"), F.sum("rows").alias("rows")).filter("rows > 0")
            .groupBy("month_start").agg(F.max_by("mrr", "month").alias("beginning_mrr")))


def reported_rows(spans: DataFrame, last: date, after: date = ALWAYS) -> DataFrame:
    """Each report's own rows with the MRR that it knows of the customer's row before: ``(month_start, mrr, prev_mrr)``.

    Most states are final before the next month's report, so the row before is the last such state. Only
    states that changed later are held together and looked through.
    """
    known = "{0}since <= {1} AND ({0}until IS NULL OR {1} < {0}until)"
    next_month = add_months("month", 1)
    in_later_reports = F.col("until").isNull() | (F.col("until") > next_month)
    final = F.col("until").isNull() & (F.col("since") <= next_month)
    in_order = Window.partitionBy("customer_id").orderBy("month", "since").rowsBetween(Window.unboundedPreceding, -1)
    state = F.struct("month", "mrr", "since", "until")
    changed_before = F.array_max(F.expr(f"filter(changed, p -> p.month < month AND {known.format('p.', 'month')})"))
    before = F.greatest("final", F.struct(changed_before["month"].alias("month"), changed_before["mrr"].alias("mrr")))
    return (spans
            .withColumn("final", F.last(F.when(final, F.struct("month", "mrr")), ignorenulls=True).over(in_order))
            .withColumn("changed", F.collect_list(F.when(in_later_reports & ~final, state))
                        .over(Window.partitionBy("customer_id")))
            .filter((F.col("month") > F.lit(after)) & (F.col("month") <= F.lit(last)) & F.expr(known.format("", "month")))
            .select(F.col("month").alias("month_start"), "mrr", F.coalesce(before["mrr"], F.lit(0)).alias("prev_mrr")))


def first_reports(customer_month: DataFrame, changes: DataFrame, last: date, after: date = ALWAYS,
                  grace_days: int = 30) -> DataFrame:
    """The bridge of each month later than ``after`` up to ``last``, as known when its books closed.

    Returns ``(month_start, beginning_mrr, new_mrr, expansion_mrr, contraction_mrr, churned_mrr, ending_mrr)``.
    """
    spans = known_spans(customer_month, changes, grace_days)
    labelled = reported_rows(spans, last, after).withColumns({
        "mrr_delta": F.col("mrr") - F.col("prev_mrr"), "mrr_movement_type": movement_type("prev_mrr", "mrr")})
    return (bridge_flows(labelled, "month_start").join(opening_balances(spans, last), "month_start", "left")
            .select("month_start", F.coalesce("beginning_mrr", F.lit(0)).alias("beginning_mrr"), "new_mrr",
                    "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr"))
