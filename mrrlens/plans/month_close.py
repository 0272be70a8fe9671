"""Closing a month: classify its rows against stored history and append them.

The stored fact is partitioned by month_start. Each customer's previous MRR
comes from that customer's latest stored row before the month; the month's
partition is written with dynamic partition overwrite, so a rerun replaces it
and earlier months are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlens.functions.expressions import movement_type
from mrrlens.operators.fact import FACT_COLUMNS, distinct_snapshot, fact_customer_month
from mrrlens.sources.storage import cut_lineage, replace_partitions


def write_fact_by_month(fact: DataFrame, path: str) -> None:
    fact.write.mode("overwrite").partitionBy("month_start").parquet(path)


def close_month(spark: SparkSession, customer_month: DataFrame, fact_path: str,
                month=None) -> DataFrame:
    """Append the fact rows of ``month`` (default: the latest snapshot month)."""
    if month is None:
        month = customer_month.agg(F.max("month")).first()[0]
    rows = (distinct_snapshot(customer_month.filter(F.col("month") == F.lit(month)))
            .select("customer_id", F.col("month").alias("month_start"), "plan_id", "mrr"))
    history = spark.read.parquet(fact_path).filter(F.col("month_start") < F.lit(month))
    latest = history.groupBy("customer_id").agg(
        F.max_by("mrr", "month_start").alias("prev_mrr"))
    closed = (rows.join(latest, "customer_id", "left")
              .withColumn("prev_mrr", F.coalesce("prev_mrr", F.lit(0)).cast("int"))
              .select("customer_id", "month_start", "plan_id", "mrr",
                      (F.col("mrr") > 0).alias("is_active"),
                      (F.col("mrr") == 0).alias("is_churn_month"),
                      "prev_mrr",
                      (F.col("mrr") - F.col("prev_mrr")).cast("int").alias("mrr_delta"),
                      movement_type("prev_mrr", "mrr").alias("mrr_movement_type")))
    replace_partitions(cut_lineage(closed), fact_path, "month_start")
    return (spark.read.parquet(fact_path).filter(F.col("month_start") == F.lit(month))
            .select(*FACT_COLUMNS))


def build_history(customer_month: DataFrame, fact_path: str, before_month) -> None:
    """Store the fact of every month before ``before_month``."""
    fact = fact_customer_month(customer_month.filter(F.col("month") < F.lit(before_month)))
    write_fact_by_month(fact, fact_path)
