"""Acquisition channels: normalisation, cost profile and channel-split reports."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import (CANONICAL_CHANNELS, NEW, UNKNOWN_CHANNEL,
                                           canonical_channel, ratio, rounded_ratio)
from mrrlens.operators.dimensions import dim_customer
from mrrlens.operators.reports import BRIDGE_COLUMNS, bridge_flows, close_bridge

ALL_CHANNELS = CANONICAL_CHANNELS + (UNKNOWN_CHANNEL,)


def channel_normalization(customers: DataFrame, acquisition_cost: DataFrame) -> DataFrame:
    """Every raw channel spelling in either table, its canonical channel and usage."""
    tagged = (customers.select(F.col("acquisition_channel").alias("raw_value"),
                               F.lit(1).alias("c"), F.lit(0).alias("a"))
              .unionByName(acquisition_cost.select(F.col("acquisition_channel").alias("raw_value"),
                                                   F.lit(0).alias("c"), F.lit(1).alias("a"))))
    return (tagged.groupBy("raw_value").agg(F.sum("c").cast("bigint").alias("customer_rows"),
                                            F.sum("a").cast("bigint").alias("cost_rows"))
            .select("raw_value", canonical_channel("raw_value").alias("canonical_channel"),
                    "customer_rows", "cost_rows"))


def channel_cost(acquisition_cost: DataFrame) -> DataFrame:
    """Cost profile per channel text exactly as delivered, every row counted."""
    return acquisition_cost.groupBy("acquisition_channel").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("cac"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"),
        F.min("cac").alias("min_cac"),
        # Exact decimal sum over the count: avg() on decimals keeps only 6 places.
        ratio(F.sum("cac"), F.count("cac")).alias("avg_cac"),
        F.max("cac").alias("max_cac"))


def customer_channels(customers: DataFrame) -> DataFrame:
    """customer_id and canonical channel, one row per customer."""
    return dim_customer(customers).select(
        "customer_id", canonical_channel("acquisition_channel").alias("channel"))


def with_channel(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row with its customer's channel; Unknown without a customers row."""
    return (fact.join(customer_channels(customers), "customer_id", "left")
            .withColumn("channel", F.coalesce("channel", F.lit(UNKNOWN_CHANNEL))))


def _month_channel_grid(fact: DataFrame) -> DataFrame:
    channels = F.array(*[F.lit(c) for c in ALL_CHANNELS])
    return (fact.select("month_start").distinct()
            .select("month_start", F.explode(channels).alias("channel")))


def growth_efficiency_by_channel(fact: DataFrame, customers: DataFrame,
                                 acquisition_cost: DataFrame) -> DataFrame:
    """Monthly spend, new customers and CAC per canonical channel (six per month)."""
    spend = (acquisition_cost
             .groupBy(F.col("signup_month").alias("month_start"),
                      canonical_channel("acquisition_channel").alias("channel"))
             .agg(F.sum("cac").alias("spend")))
    new = (with_channel(fact.filter(F.col("mrr_movement_type") == NEW), customers)
           .groupBy("month_start", "channel").agg(F.count(F.lit(1)).alias("new_customers")))
    grid = _month_channel_grid(fact)
    rows = (grid.join(spend, ["month_start", "channel"], "left")
            .join(new, ["month_start", "channel"], "left"))
    spend_col = F.coalesce("spend", F.lit(0)).cast("decimal(22,2)")
    new_col = F.coalesce("new_customers", F.lit(0)).cast("bigint")
    return rows.select(
        "month_start", "channel", spend_col.alias("marketing_spend"),
        new_col.alias("new_customers"),
        rounded_ratio((spend_col * 100).cast("decimal(38,0)"),
                      new_col.cast("decimal(38,0)") * 100, 2).alias("cac"))


def mrr_bridge_by_channel(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """The monthly MRR bridge per canonical channel, each opening from its own previous month."""
    flows = bridge_flows(with_channel(fact, customers), "month_start", "channel")
    bridge = close_bridge(flows, Window.partitionBy("channel").orderBy("month_start"))
    cols = BRIDGE_COLUMNS[:1] + ["channel"] + BRIDGE_COLUMNS[1:]
    return bridge.select(*cols)


def mrr_cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Paying customers and MRR for every subset of (month, plan, channel).

    Paying rows are first reduced to the finest grain with partial
    aggregation; the cube then runs over that small table instead of
    expanding every fact row eight times.
    """
    paying = with_channel(fact.filter(F.col("mrr") > 0), customers)
    finest = paying.groupBy("month_start", "plan_id", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mrr").alias("m"))
    cube = finest.cube("month_start", "plan_id", "channel").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("n").cast("bigint").alias("paying_customers"),
        F.sum("m").cast("bigint").alias("mrr"))
    return cube.select("month_start", "plan_id", "channel", "grouping_level",
                       "paying_customers", "mrr")


