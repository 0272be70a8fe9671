"""Monthly reports over the fact: MRR bridge, retention and unit economics.

Each report reduces the fact to one row per month in a single ``agg`` (partial
aggregation on the map side, so the shuffle carries at most one row per month
per task) and only then applies month-level windows or joins. Month-sized
inputs have a proven bound (the number of months), so they may be broadcast
or gathered into one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import (CHURN, CONTRACTION, EXPANSION, NEW, ratio,
                                           rounded_ratio)
from mrrlens.functions.joins import PER_MONTH, broadcast_bounded


def chronological() -> Window:
    """All report months in order; the input is month-sized, so one partition is fine."""
    return Window.orderBy("month_start")


def _sum_if(cond, value) -> F.Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast("bigint")


def _is(label: str) -> F.Column:
    return F.col("mrr_movement_type") == label


def bridge_flows(fact: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: active customers, ending MRR and the four movement flows."""
    mrr, delta = F.col("mrr"), F.col("mrr_delta")
    return fact.groupBy(*keys).agg(
        F.count_if(mrr > 0).alias("active_customers"),
        F.sum(mrr).cast("bigint").alias("ending_mrr"),
        _sum_if(_is(NEW), mrr).alias("new_mrr"),
        _sum_if(_is(EXPANSION), delta).alias("expansion_mrr"),
        _sum_if(_is(CONTRACTION), -delta).alias("contraction_mrr"),
        _sum_if(_is(CHURN), -delta).alias("churned_mrr"),
    )


def close_bridge(flows: DataFrame, window: Window) -> DataFrame:
    """Opening balance from the previous reported month, then reconciliation."""
    beginning = F.coalesce(F.lag("ending_mrr").over(window), F.lit(0)).cast("bigint")
    calculated = (F.col("beginning_mrr") + F.col("new_mrr") + F.col("expansion_mrr")
                  - F.col("contraction_mrr") - F.col("churned_mrr"))
    return (flows.withColumn("beginning_mrr", beginning)
            .withColumn("calculated_ending_mrr", calculated)
            .withColumn("bridge_diff", F.col("ending_mrr") - F.col("calculated_ending_mrr")))


BRIDGE_COLUMNS = ["month_start", "active_customers", "beginning_mrr", "new_mrr",
                  "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr",
                  "calculated_ending_mrr", "bridge_diff"]


def mrr_bridge(fact: DataFrame) -> DataFrame:
    """Monthly MRR bridge: opening, new, expansion, contraction, churn, closing.

    ``bridge_diff`` is non-zero where customers vanish without a zero row,
    skip months or carry negative MRR; it is reported, never repaired.
    """
    bridge = close_bridge(bridge_flows(fact, "month_start"), chronological())
    return bridge.select(*BRIDGE_COLUMNS).orderBy("month_start")


def monthly_retention(fact: DataFrame) -> DataFrame:
    """Logo, gross and net revenue retention of customers paying on their previous row."""
    existing = F.col("prev_mrr") > 0
    delta = F.col("mrr_delta")
    monthly = fact.groupBy("month_start").agg(
        F.count_if(existing).alias("existing_customers"),
        F.count_if(existing & (F.col("mrr") > 0)).alias("retained_customers"),
        _sum_if(existing, F.col("prev_mrr")).alias("beginning_mrr_existing"),
        _sum_if(existing & _is(EXPANSION), delta).alias("expansion_mrr_existing"),
        _sum_if(existing & _is(CONTRACTION), -delta).alias("contraction_mrr_existing"),
        _sum_if(existing & _is(CHURN), -delta).alias("churned_mrr_existing"),
    )
    base = F.col("beginning_mrr_existing")
    lost = F.col("contraction_mrr_existing") + F.col("churned_mrr_existing")
    return monthly.select(
        "month_start", "existing_customers", "retained_customers",
        ratio("retained_customers", "existing_customers").alias("logo_retention_rate"),
        "beginning_mrr_existing", "expansion_mrr_existing", "contraction_mrr_existing",
        "churned_mrr_existing",
        ratio(base - lost, base).alias("grr"),
        ratio(base + F.col("expansion_mrr_existing") - lost, base).alias("nrr"),
    ).orderBy("month_start")


def monthly_spend(acquisition_cost: DataFrame) -> DataFrame:
    """Acquisition spend per booking month; every row counts, NULL costs skipped."""
    return (acquisition_cost.groupBy(F.col("signup_month").alias("month_start"))
            .agg(F.sum("cac").alias("spend")))


def customer_counts(fact: DataFrame, *keys: str) -> DataFrame:
    mrr = F.col("mrr")
    return fact.groupBy(*keys).agg(
        F.count_if(_is(NEW)).alias("new_customers"),
        F.count_if(mrr > 0).alias("active_customers"),
        F.count_if(F.col("prev_mrr") > 0).alias("beginning_active_customers"),
        F.count_if(_is(CHURN)).alias("churned_customers"),
        F.sum(mrr).cast("bigint").alias("total_mrr"),
    )


def unit_economics(metrics: DataFrame) -> DataFrame:
    """CAC, ARPU, churn rate, LTV and LTV/CAC from counts and spend.

    Each metric is written as one fraction of whole numbers (spend in cents)
    and rounded once, so LTV and LTV/CAC never see rounded inputs.
    """
    def whole(name):
        # 38-digit whole numbers, so products of counts cannot overflow 64 bits.
        return F.col(name).cast("decimal(38,0)")

    spend_cents = (F.col("marketing_spend") * 100).cast("decimal(38,0)")
    new, active = whole("new_customers"), whole("active_customers")
    beginning, churned = whole("beginning_active_customers"), whole("churned_customers")
    mrr = whole("total_mrr")
    ltv_num = F.when(beginning != 0, mrr * beginning)
    ltv_cac_num = F.when((beginning != 0) & (new != 0), mrr * beginning * new * 100)
    return metrics.select(
        "*",
        rounded_ratio(spend_cents, new * 100, 2).alias("cac"),
        rounded_ratio(mrr, active, 2).alias("arpu"),
        rounded_ratio(churned, beginning, 4).alias("churn_rate"),
        rounded_ratio(ltv_num, active * churned, 2).alias("ltv"),
        rounded_ratio(ltv_cac_num, active * churned * spend_cents, 2).alias("ltv_cac_ratio"),
    )


GROWTH_COLUMNS = ["month_start", "marketing_spend", "new_customers", "active_customers",
                  "beginning_active_customers", "churned_customers", "total_mrr", "cac",
                  "arpu", "churn_rate", "ltv", "ltv_cac_ratio"]


def growth_efficiency(fact: DataFrame, acquisition_cost: DataFrame) -> DataFrame:
    """Monthly unit economics; fact months drive the report, other spend is dropped.

    Both sides are aggregated to one row per month before the join, and the
    spend side (one row per booking month) is broadcast.
    """
    metrics = customer_counts(fact, "month_start")
    spend = monthly_spend(acquisition_cost)
    joined = (metrics.join(broadcast_bounded(spend, PER_MONTH), "month_start", "left")
              .withColumn("marketing_spend",
                          F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(22,2)")))
    return unit_economics(joined).select(*GROWTH_COLUMNS).orderBy("month_start")
