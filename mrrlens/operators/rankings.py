"""Top-k, concentration and percentiles per month, without hot windows.

A month is a hot key: at scale one month holds billions of rows, so no window
here is partitioned by month over raw rows. Instead rows are first counted per
(month, value) with map-side partial aggregation; ranks, prefix sums and
nearest-rank positions are then computed over those distinct values, whose
number per month is bounded by the number of distinct MRR amounts, and the
few winning values are joined back (broadcast: at most k values per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.expressions import EXPANSION, ratio
from mrrlens.functions.joins import PER_MONTH, TOP_K, broadcast_bounded
from mrrlens.operators.fact import distinct_snapshot


def value_counts(rows: DataFrame, value: str) -> DataFrame:
    """(month_start, value, n, larger): rows per value and rows with a larger value."""
    counts = rows.groupBy("month_start", value).agg(F.count(F.lit(1)).alias("n"))
    desc = Window.partitionBy("month_start").orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, -1)
    return counts.withColumn("larger", F.coalesce(F.sum("n").over(desc), F.lit(0)))


def top_k_with_ties(rows: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows with a larger value in the month) is at most k."""
    ranks = (value_counts(rows, value)
             .filter(F.col("larger") < k)
             .withColumn("rank", (F.col("larger") + 1).cast("int"))
             .select("month_start", value, "rank"))
    return rows.join(broadcast_bounded(ranks, TOP_K), ["month_start", value])


def paying_rows(customer_month: DataFrame) -> DataFrame:
    return (distinct_snapshot(customer_month)
            .filter(F.col("mrr") > 0)
            .select("customer_id", F.col("month").alias("month_start"), "mrr"))


def top_customers_by_mrr(customer_month: DataFrame, k: int = 10) -> DataFrame:
    """The k largest paying customers by MRR in every month, ties kept."""
    return (top_k_with_ties(paying_rows(customer_month), "mrr", k)
            .select("month_start", "customer_id", "mrr", "rank"))


def top_expansions(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k largest MRR expansions in every month, ties kept."""
    expansions = fact.filter(F.col("mrr_movement_type") == EXPANSION)
    return (top_k_with_ties(expansions, "mrr_delta", k)
            .select("month_start", "customer_id", "prev_mrr", "mrr", "mrr_delta", "rank"))


def _sum_of_largest(k) -> F.Column:
    """Sum of the k largest values, from per-value counts and rows larger."""
    taken = F.greatest(F.lit(0), F.least(F.col("n"), k - F.col("larger")))
    return F.sum(taken * F.col("mrr"))


def revenue_concentration(customer_month: DataFrame) -> DataFrame:
    """Share of MRR held by the 10 and the top 1% largest customers, and the HHI."""
    rows = paying_rows(customer_month)
    totals = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("paying_customers"),
        F.sum("mrr").cast("bigint").alias("total_mrr"),
        F.sum(F.col("mrr").cast("double") * F.col("mrr")).alias("sum_sq"))
    counts = value_counts(rows, "mrr").join(broadcast_bounded(totals, PER_MONTH), "month_start")
    top_1pct = F.ceil(F.col("paying_customers") / 100)
    tops = counts.groupBy("month_start").agg(
        _sum_of_largest(F.lit(10)).alias("top10"),
        _sum_of_largest(top_1pct).alias("top1pct"))
    return (totals.join(tops, "month_start")
            .select("month_start", "paying_customers", "total_mrr",
                    ratio("top10", "total_mrr").alias("top10_share"),
                    ratio("top1pct", "total_mrr").alias("top1pct_share"),
                    (F.col("sum_sq") / (F.col("total_mrr").cast("double") ** 2)).alias("hhi")))


QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def mrr_percentiles(customer_month: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles: the value at position ceil(q n) in sorted order."""
    rows = paying_rows(customer_month)
    counts = rows.groupBy("month_start", "mrr").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("month_start").orderBy("mrr").rowsBetween(
        Window.unboundedPreceding, 0)
    per_month = Window.partitionBy("month_start")
    cum = (counts.withColumn("through", F.sum("n").over(upto))
           .withColumn("paying_rows", F.sum("n").over(per_month)))
    picks = [F.min(F.when(F.col("through") >= F.ceil(F.col("paying_rows") * q),
                          F.col("mrr"))).alias(name) for name, q in QUANTILES.items()]
    return (cum.groupBy("month_start").agg(F.first("paying_rows").cast("bigint")
                                           .alias("paying_rows"), *picks))


def approx_mrr_percentiles(customer_month: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch; rank error at most n / accuracy."""
    rows = paying_rows(customer_month)
    qs = list(QUANTILES.values())
    agg = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("paying_rows"),
        F.percentile_approx("mrr", qs, accuracy).alias("p"))
    return agg.select("month_start", "paying_rows",
                      *[F.col("p")[i].alias(name) for i, name in enumerate(QUANTILES)])


def approx_active_customers(customer_month: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per quarter and year.

    Rows are de-duplicated first; then each period keeps one mergeable sketch
    per task, so no period's customer ids are ever gathered in one place, and
    ``paying_rows`` is an exact count. (Mixing an exact distinct count into
    the same aggregate would make Spark carry a sketch per distinct row.)
    """
    paying = distinct_snapshot(customer_month).filter(F.col("mrr") > 0)
    parts = []
    for period_type in ("quarter", "year"):
        start = F.trunc("month", period_type).alias("period_start")
        parts.append(paying.groupBy(start).agg(
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
            F.count(F.lit(1)).alias("paying_rows"))
            .select(F.lit(period_type).alias("period_type"), "*"))
    return parts[0].unionByName(parts[1])
