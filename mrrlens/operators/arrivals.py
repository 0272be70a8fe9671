"""Corrections beside what was billed when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.operators.fact import distinct_snapshot

DAY_MICROS = 86_400_000_000


def corrections_at_arrival(changes: DataFrame, customer_month: DataFrame) -> DataFrame:
    """Each change with its customer's latest month that had begun when it arrived, and that month's plan and MRR.

    An as-of join without a range join: changes and months of a customer are sorted together by time, and
    the last month seen is carried forward. A month begins at 00:00 UTC on its first day, before
    changes that arrive at that instant. The session's time zone plays no part.
    """
    columns = ["change_id", "customer_id", "month", "loaded_at"]
    billed = F.struct(F.col("month").alias("current_month"), F.col("plan_id").alias("current_plan_id"),
                      F.col("mrr").alias("current_mrr"))
    months = distinct_snapshot(customer_month).select(
        "customer_id", (F.unix_date("month").cast("bigint") * DAY_MICROS).alias("at"), F.lit(0).alias("turn"),
        billed.alias("billed"))
    arrived = (changes.select(*columns).dropDuplicates(["change_id"])
               .withColumns({"at": F.unix_micros("loaded_at"), "turn": F.lit(1)}))
    so_far = (Window.partitionBy("customer_id").orderBy("at", "turn")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (arrived.unionByName(months, allowMissingColumns=True)
            .withColumn("billed", F.last("billed", ignorenulls=True).over(so_far))
            .filter("turn = 1").select(*columns, "billed.*"))
