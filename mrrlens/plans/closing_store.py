"""Results that are fixed once a period is closed: settled amounts and published reports.

Each closing adds the periods since the last one as a folder of their own. A folder counts once it was
written to the end, so a stopped closing is simply done again, and nothing stored is ever rewritten.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlens.operators.closings import ALWAYS, first_reports, settlement_amounts, settlement_run
from mrrlens.operators.reports import chronological

AMOUNTS = "run_date date, customer_id bigint, amount bigint"
REPORTS = ("month_start date, beginning_mrr bigint, new_mrr bigint, expansion_mrr bigint, contraction_mrr bigint, "
           "churned_mrr bigint, ending_mrr bigint")


class ClosedPeriods:
    """An append-only table at ``path`` that knows up to which period it is complete."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _complete(self) -> list[str]:
        """Names of the folders written to the end, in order of the last period that they hold."""
        sc = self.spark.sparkContext
        markers = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        found = markers.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(markers)
        return sorted(f.getPath().getParent().getName() for f in found or [])

    def last(self) -> date:
        """The last period stored, or a date before all periods."""
        return max((date.fromisoformat(name[:10]) for name in self._complete()), default=ALWAYS)

    def add(self, rows: DataFrame, last: date) -> None:
        """Store the rows of all periods since the last stored one, up to ``last``."""
        rows.write.parquet(f"{self.path}/{last.isoformat()}-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        folders = [f"{self.path}/{name}" for name in self._complete()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class SettlementStore:
    """Amounts billed or credited to customers because of corrections, run by run."""

    def __init__(self, spark: SparkSession, path: str):
        self.runs = ClosedPeriods(spark, path, AMOUNTS)

    def settle(self, customer_month: DataFrame, changes: DataFrame, until: date | None = None) -> None:
        """Store the amounts of every run since the last one, up to the run on ``until``.

        Without ``until``, the first run after the latest correction is the last. A run that is stored
        already settles nothing again.
        """
        last = until or changes.agg(F.max(settlement_run())).first()[0]
        done = self.runs.last()
        if last and last > done:
            due = F.col("run_date").between(F.date_add(F.lit(done), 1), F.lit(last))
            self.runs.add(settlement_amounts(customer_month, changes).filter(due), last)

    def amounts(self) -> DataFrame:
        """``(run_date, customer_id, amount)`` of all runs so far."""
        return self.runs.read()


class PublishedBridge:
    """The monthly MRR bridge as published when each month's books closed."""

    def __init__(self, spark: SparkSession, path: str):
        self.reports = ClosedPeriods(spark, path, REPORTS)

    def close_books(self, customer_month: DataFrame, changes: DataFrame, until: date | None = None) -> None:
        """Store the report of every month since the last stored one, up to ``until`` (default: all months)."""
        last = until or customer_month.select("month").unionAll(changes.select("month")).agg(F.max("month")).first()[0]
        done = self.reports.last()
        if last and last > done:
            self.reports.add(first_reports(customer_month, changes, last, after=done), last)

    def bridge(self) -> DataFrame:
        """Each report with ``restated_mrr``: what corrections changed in the month before since it was published."""
        opening = F.coalesce(F.lag("ending_mrr").over(chronological()), F.lit(0))
        gap = F.expr("ending_mrr - (beginning_mrr + new_mrr + expansion_mrr - contraction_mrr - churned_mrr)")
        return (self.reports.read().withColumn("opening_mrr", opening)
                .select("month_start", "opening_mrr", (F.col("beginning_mrr") - F.col("opening_mrr")).alias("restated_mrr"),
                        "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr",
                        gap.alias("bridge_diff")))
