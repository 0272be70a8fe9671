"""Customer retention between any two months from small stored summaries.

For each month and channel a theta sketch of the paying customers is stored. A sketch has
a bounded size whatever the number of customers, and two of them can be intersected, so any
pair of months is answered without reading customer rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlens.operators.channels import with_channel
from mrrlens.operators.fact import distinct_snapshot
from mrrlens.sources.storage import cut_lineage, replace_partitions

# A sketch keeps up to 2**14 hashes (128 KB): exact below that, with a standard error of 0.8% above.
SKETCH_BITS = 14


class RetentionStore:
    """Stored summaries at ``path``: one sketch of paying customers per month and channel."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add_months(self, customer_month: DataFrame, customers: DataFrame) -> None:
        """Summarise every month in ``customer_month``; months stored before are replaced."""
        paying = distinct_snapshot(customer_month.filter("mrr > 0").select("customer_id", "month", "mrr"))
        sketches = (with_channel(paying, customers).groupBy("month", "channel")
                    .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))
        replace_partitions(cut_lineage(sketches), self.path, "month")

    def between_months(self) -> DataFrame:
        """Customers paying in a base month and how many also pay in a later one, per channel.

        One row per pair of months in which the channel has paying customers, whatever lies between them.
        """
        stored = self.spark.read.parquet(self.path)
        base = stored.select("channel", F.col("month").alias("base_month"), F.col("customers").alias("base"))
        later = stored.select("channel", F.col("month").alias("later_month"), F.col("customers").alias("later"))
        return (base.join(later, "channel").filter("base_month < later_month")
                .select("channel", "base_month", "later_month",
                        F.theta_sketch_estimate("base").alias("base_customers"),
                        F.theta_sketch_estimate(F.theta_intersection("base", "later")).alias("retained_customers")))
