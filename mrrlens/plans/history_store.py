"""Every version of every customer-month in one stored table.

Two times describe a row: the month it is about and when it was known. The table holds
one row per delivered value and correction, partitioned by month and customer bucket, and
only ever grows: a batch of corrections is appended, and versions are put in order when they are
read. So neither order nor batches matter, a stopped write loses nothing, and corrections that
are applied again find their like and change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrlens.operators.corrections import KEY, SNAPSHOT_COLUMNS
from mrrlens.operators.fact import distinct_snapshot
from mrrlens.plans.snapshot_store import PARTITIONS, bucket_of, save_buckets, saved_buckets, store_buckets
from mrrlens.sources.storage import by_partition

STATE = ["deleted", "plan_id", "mrr"]


def delivered_versions(customer_month: DataFrame) -> DataFrame:
    """Delivered rows, known from the start (identical repeats once)."""
    return distinct_snapshot(customer_month).select(
        *KEY, F.lit(None).cast("timestamp").alias("known_from"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"), "plan_id", "mrr")


def corrected_versions(changes: DataFrame) -> DataFrame:
    """One version per change; copies collapse before they are shuffled."""
    return changes.groupBy(*KEY, F.col("loaded_at").alias("known_from"), "change_id").agg(
        F.first(F.col("op") == "delete").alias("deleted"), F.first("plan_id").alias("plan_id"),
        F.first("mrr").alias("mrr"))


class HistoryStore:
    """A stored history of the customer-month snapshot at ``path``.

    ``buckets`` splits every month by customer, as for the stored snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        self.buckets = saved_buckets(spark, path) or store_buckets(spark, buckets)

    def _write(self, versions: DataFrame, mode: str) -> None:
        rows = versions.withColumn("bucket", bucket_of("customer_id", self.buckets))
        by_partition(rows, PARTITIONS).write.mode(mode).partitionBy(*PARTITIONS).parquet(self.path)

    def initialise(self, customer_month: DataFrame) -> None:
        """Store the delivered snapshot as a new table; an existing one is an error."""
        self._write(delivered_versions(customer_month), "errorifexists")
        save_buckets(self.spark, self.path, self.buckets)

    def apply(self, changes: DataFrame) -> None:
        """Add a batch of corrections."""
        self._write(corrected_versions(changes), "append")

    def _versions(self, known: Column | None = None) -> DataFrame:
        """The state of each customer-month from each time on; of changes at one time the last id counts."""
        rows = self.spark.read.parquet(self.path)
        if known is not None:
            rows = rows.filter(known)
        last = F.max_by(F.struct(*STATE), F.coalesce("change_id", F.lit(-(1 << 63))))
        # Dealt by customer-month once, which serves this grouping and all that follows each one's versions.
        return rows.repartition(*KEY).groupBy(*KEY, "known_from").agg(last.alias("state"))

    def history(self) -> DataFrame:
        """One row per customer, month and stretch of time in which the same plan and MRR were known.

        ``known_from`` is NULL for delivered values, ``known_to`` for what still holds. A change that alters
        nothing starts no row, and between a deletion and the next value there is none.
        """
        in_time = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("known_from"))
        nothing = F.struct(F.lit(True).alias("deleted"), F.lit(None).cast("bigint").alias("plan_id"),
                           F.lit(None).cast("int").alias("mrr"))
        state = F.when(F.col("state.deleted"), nothing).otherwise(F.col("state"))
        turns = (self._versions().withColumn("state", state)
                 .withColumn("before", F.coalesce(F.lag("state").over(in_time), nothing))
                 .filter(~F.col("state").eqNullSafe(F.col("before"))))
        return (turns.withColumn("known_to", F.lead("known_from").over(in_time))
                .filter(~F.col("state.deleted"))
                .select(*KEY, "state.plan_id", "state.mrr", "known_from", "known_to"))

    def snapshot_as_of(self, time) -> DataFrame:
        """The snapshot as it was known at ``time``."""
        known = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(time))
        latest = F.max_by("state", F.coalesce(F.unix_micros("known_from"), F.lit(-(1 << 63))))
        return (self._versions(known).groupBy(*KEY).agg(latest.alias("state")).filter(~F.col("state.deleted"))
                .select(*KEY, "state.plan_id", "state.mrr").select(*SNAPSHOT_COLUMNS))
