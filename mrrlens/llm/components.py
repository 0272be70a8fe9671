"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.session import new_run_dir


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.filter(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges have a > b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter(F.col("b") > F.col("least")).select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").unionByName(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the links ``(a, b)``: ``(node, component)``, named by the smallest node.

    Nodes without a link to another node have no row. Each round is written to
    the session's shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a <> b").distinct()
    edges.write.parquet(f"{folder}/0")
    edges, before, turn = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, turn = state, turn + 1
        small_star(large_star(edges)).write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
