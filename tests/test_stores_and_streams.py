"""Stored tables and streams agree with their batch definitions, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mrrlens import jobs
from mrrlens.operators import reports
from mrrlens.operators.corrections import merge_changes
from mrrlens.operators.fact import fact_customer_month
from mrrlens.sources.tables import read_source
from tests.compare import assert_same_rows


def split_feed(spark, data_dir, folder, parts=4):
    """Write the corrections feed as several files, in arrival order, for micro-batches."""
    changes = read_source(spark, data_dir, "customer_month_changes")
    ordered = changes.withColumn("_i", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_i"), F.max("_i")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for p in range(parts):
        lo = bounds[0] + p * step
        (ordered.filter((F.col("_i") >= lo) & (F.col("_i") < lo + step)).drop("_i")
         .coalesce(1).write.parquet(os.path.join(folder, f"batch-{p:03d}")))
    return folder


def expected_merge(spark, data_dir):
    return merge_changes(read_source(spark, data_dir, "customer_month"),
                         read_source(spark, data_dir, "customer_month_changes"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_merge_in_place(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(jobs.changes_merge(spark, data_dir).collect(),
                     expected_merge(spark, data_dir).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_refresh_equals_full_rebuild(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.incremental_refresh(spark, data_dir)
    want = fact_customer_month(expected_merge(spark, data_dir))
    assert_same_rows(got.collect(), want.collect())


def test_incremental_refresh_republishes_reports(spark, small_dir):
    jobs.incremental_refresh(spark, small_dir)
    want = reports.mrr_bridge(fact_customer_month(expected_merge(spark, small_dir)))
    assert_same_rows(spark.table("mart.mrr_bridge").collect(), want.collect())
