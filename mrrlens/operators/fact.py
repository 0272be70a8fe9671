"""The customer-month fact: each snapshot row classified by revenue movement.

Plan: the snapshot is de-duplicated on (customer_id, month) with a map-side
partial aggregate, so a hot group of copies collapses before it is shuffled;
then one exchange on customer_id feeds a sort and a single ``lag`` window.
No customer holds more rows than there are months, so no window partition
is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import movement_type

FACT_COLUMNS = ["customer_id", "month_start", "plan_id", "mrr", "is_active",
                "is_churn_month", "prev_mrr", "mrr_delta", "mrr_movement_type"]


def customer_history(order_col: str = "month_start") -> Window:
    """Each customer's rows in month order."""
    return Window.partitionBy("customer_id").orderBy(order_col)


def distinct_snapshot(customer_month: DataFrame) -> DataFrame:
    """Snapshot rows with identical repeats counted once.

    Rows equal in (customer_id, month) are copies, so keeping one per key is
    the same as a full-row ``distinct`` but groups on two narrow columns. The
    aggregate names its results anew, so two facts can be compared or joined.
    """
    key = ["customer_id", "month"]
    others = [F.first(c).alias(c) for c in customer_month.columns if c not in key]
    rows = customer_month.groupBy(*key).agg(*others) if others else customer_month.distinct()
    return rows.select(*customer_month.columns)


def classify(rows: DataFrame) -> DataFrame:
    """Add prev_mrr, mrr_delta, flags and the movement label.

    ``rows`` has customer_id, month_start, plan_id and mrr with one row per
    customer and month. "Previous" is the customer's previous row, not the
    previous calendar month: holes are not filled.
    """
    return with_previous(rows).select(*fact_columns())


def with_previous(rows: DataFrame) -> DataFrame:
    """Add prev_mrr, from which all other columns of the fact follow."""
    prev = F.coalesce(F.lag("mrr").over(customer_history()), F.lit(0)).cast("int")
    return rows.withColumn("prev_mrr", prev)


def fact_columns() -> list[Column]:
    """The fact's columns, from a row's own values and ``prev_mrr``."""
    return [F.col("customer_id"), F.col("month_start"), F.col("plan_id"), F.col("mrr"),
            (F.col("mrr") > 0).alias("is_active"),
            (F.col("mrr") == 0).alias("is_churn_month"),
            F.col("prev_mrr"),
            (F.col("mrr") - F.col("prev_mrr")).cast("int").alias("mrr_delta"),
            movement_type("prev_mrr", "mrr").alias("mrr_movement_type")]


def fact_customer_month(customer_month: DataFrame) -> DataFrame:
    """Customer-month fact over a (possibly repeated) snapshot."""
    rows = (distinct_snapshot(customer_month)
            .select("customer_id", F.col("month").alias("month_start"), "plan_id", "mrr"))
    return classify(rows)
