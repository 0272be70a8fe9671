"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What each broadcast side is bounded by. Sides without such a structural
# bound are never hinted: adaptive execution measures them at run time and
# broadcasts only below its threshold, sort-merge joining otherwise.
PLAN_CATALOGUE = "plan catalogue: a fixed, small reference table"
PER_MONTH = "one row per month"
PER_BUCKET = "at most the configured number of customer buckets"
PER_PARTITION = "at most months x customer buckets"
TOP_K = "at most k values per month"
PER_SEGMENT = "one row per segment"


def broadcast_bounded(df: DataFrame, bound: str) -> DataFrame:
    """Broadcast ``df``, whose size is bounded by ``bound`` rather than by the data."""
    if not bound:
        raise ValueError("a broadcast side must state its size bound")
    return F.broadcast(df)
