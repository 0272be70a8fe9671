"""Revenue movements announced as billing rows arrive.

A row is labelled against the customer's latest earlier month, and a row that comes late also
corrects the label of the month after it. What was published before is all that a micro-batch needs to know of
its customers. It publishes its new and corrected labels in a folder of its own, which a repeated
batch writes again, so nothing is lost or repeated by a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import movement_type
from mrrlens.streaming.corrections import run_streams

LABELLED = "customer_id long, day int, mrr int, prev_mrr int"


def movement_columns() -> list[Column]:
    return [F.col("customer_id"), F.date_from_unix_date("day").alias("month_start"), F.col("mrr"), F.col("prev_mrr"),
            (F.col("mrr") - F.col("prev_mrr")).alias("mrr_delta"),
            movement_type("prev_mrr", "mrr").alias("mrr_movement_type")]


def labelled(rows: DataFrame) -> DataFrame:
    """New and corrected labels from billing rows, of which those with ``is_new`` were not announced before.

    Copies add nothing. A month's label is corrected when the customer's month before it is new.
    """
    months = Window.partitionBy("customer_id").orderBy("day")
    return (rows.groupBy("customer_id", "day")
            .agg(F.min_by("mrr", "is_new").alias("mrr"), F.min("is_new").alias("is_new"))
            .withColumns({"prev_mrr": F.coalesce(F.lag("mrr").over(months), F.lit(0)),
                          "follows_new": F.coalesce(F.lag("is_new").over(months), F.lit(False))})
            .filter("is_new OR follows_new").select("customer_id", "day", "mrr", "prev_mrr"))


class MovementStream:
    """Published movements under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def follow(self, customer_month: DataFrame, max_batches: int | None = None, continuous: bool = False) -> None:
        """Label what is new in the stream of snapshot rows; a later call goes on from there."""
        def publish(batch: DataFrame, epoch: int) -> None:
            rows = batch.withColumn("is_new", F.lit(True))
            if epoch > 0:
                known = self._published().filter(F.col("epoch") < epoch).join(
                    batch.select("customer_id"), "customer_id", "left_semi")
                rows = rows.unionByName(known.select("customer_id", "day", "mrr", F.lit(False).alias("is_new")))
            labelled(rows).write.mode("overwrite").parquet(f"{self.root}/movements/epoch={epoch}")

        rows = customer_month.select("customer_id", F.unix_date("month").alias("day"), "mrr")
        writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", f"{self.root}/progress")
        run_streams(self.spark, writer, continuous, max_batches)

    def _published(self) -> DataFrame:
        return self.spark.read.schema(f"{LABELLED}, epoch long").parquet(f"{self.root}/movements")

    def announced(self) -> DataFrame:
        """Every label as it was published, with the number of its micro-batch."""
        return self._published().select(*movement_columns(), "epoch")

    def movements(self) -> DataFrame:
        """The latest label of every customer and month."""
        latest = self._published().groupBy("customer_id", "day").agg(
            F.max_by("mrr", "epoch").alias("mrr"), F.max_by("prev_mrr", "epoch").alias("prev_mrr"))
        return latest.select(*movement_columns())
