"""URL filters from path templates per host.

The segments of a host's paths form a tree. Where nearly every page has a segment
of its own, segments are variable and become wildcards, which leaves a handful of
templates per host, however many pages it has. Branches of one shape whose labelled pages are alike are
merged, and a template is rejected when its smoothed share of bad labels is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrlens.llm.decontamination import CAPITALS

ALLOW, BLOCK = "allow", "block"
# Share of pages that a segment needs among variable ones.
COMMON_SHARE = 0.2
# What a page without a label counts as evidence for allowing, beside 1 for a labelled one.
UNLABELLED_WEIGHT = 0.5
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A to Z lower-cased; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """Path after the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers a page, else NULL.

    A rule covers its host, all subdomains and every path that starts with its own.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) \
            & path.startswith(slash + rule_path)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def with_templates(pages: DataFrame, min_share: float, max_variety: float) -> DataFrame:
    """Add ``template``, the path with variable segments as ``*``.

    A segment stays if at least ``min_share`` of the host's pages that deep have
    it there. Where there are more than ``max_variety`` distinct segments a page, it
    must also repeat and have ``COMMON_SHARE`` of them. So the kept segments of a
    host are bounded by its paths' depth.
    """
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    pages = pages.withColumn("_segments", segments)
    counts = (pages.select("host", F.posexplode("_segments").alias("depth", "segment"))
              .groupBy("host", "depth", "segment").count())
    totals = counts.groupBy("host", "depth").agg(
        F.sum("count").alias("total"), F.count("*").alias("distinct"))
    stable = F.col("distinct") <= max_variety * F.col("total")
    common = (F.col("count") > 1) & (F.col("count") >= COMMON_SHARE * F.col("total"))
    kept = (counts.join(totals, ["host", "depth"])
            .filter((F.col("count") >= min_share * F.col("total")) & (stable | common))
            .groupBy("host").agg(F.collect_set(F.struct("depth", "segment")).alias("_kept")))
    known = F.transform("_segments", lambda s, i: F.when(
        F.array_contains("_kept", F.struct(i.alias("depth"), s.alias("segment"))), s).otherwise("*"))
    return (pages.join(kept, "host", "left")
            .withColumn("template", F.concat(F.lit("/"), F.array_join(known, "/")))
            .drop("_segments", "_kept"))


def rejected_templates(labelled: DataFrame, min_purity: float, prior_weight: float) -> DataFrame:
    """Templates ``(host, template)`` to reject, from pages with ``label`` allow, block or NULL.

    Branches of a host with the same shape (which segments are fixed) and the
    same tenth of smoothed purity are merged, so that thin branches share evidence.
    Pages without a label are weak evidence for allowing.
    """
    bad = F.sum(F.when(F.col("label") == BLOCK, 1).otherwise(0))
    evidence = F.sum(F.when(F.col("label").isNull(), UNLABELLED_WEIGHT).otherwise(1.0))
    purity = (F.col("bad") + prior_weight / 2) / (F.col("evidence") + prior_weight)
    branches = (labelled.groupBy("host", "template")
                .agg(bad.alias("bad"), evidence.alias("evidence"))
                .withColumn("shape", F.regexp_replace("template", r"[^/*]+", "+"))
                .withColumn("band", F.floor(purity * 10)))
    merged = (branches.groupBy("host", "shape", "band")
              .agg(F.sum("bad").alias("bad"), F.sum("evidence").alias("evidence"))
              .filter(purity >= min_purity).select("host", "shape", "band"))
    return (branches.join(merged, ["host", "shape", "band"], "left_semi")
            .select("host", "template"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url", min_share: float = 0.02, max_variety: float = 0.5,
               min_purity: float = 0.8, prior_weight: float = 2.0) -> DataFrame:
    """Allow or block every page by its URL.

    Pages covered by a rule take the rule's verdict, and are the labels from which
    the templates of the other pages are judged; templates without labels are
    allowed. Returns ``(id_col, host, path, rule, template, verdict)``, one row
    per input row. A NULL URL or one without ``://`` has an empty host and path.
    """
    labels = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    parts = (pages.select(F.col(id_col), F.col(url_col).alias("_url"))
             .select(id_col, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
             .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("label", labels[F.col("rule")]))
    judged = with_templates(parts, min_share, max_variety)
    rejected = rejected_templates(judged, min_purity, prior_weight).withColumn("_reject", F.lit(True))
    own = F.when(F.col("_reject"), BLOCK).otherwise(ALLOW)
    return (judged.join(rejected, ["host", "template"], "left")
            .select(id_col, "host", "path", "rule", "template",
                    F.coalesce("label", own).alias("verdict")))
