"""Benchmark passages in a corpus, found with a positional inverted index.

Every phrase looked for is searched from its rarest term: the index stores the
places of those terms in the corpus, each with the terms around it. A phrase's
start is a place less the term's offset in the phrase, and the phrase matches where
the offset-adjusted places of its other terms are there as well. Terms anywhere
near in any order make a proximity match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.session import new_run_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters but digits and lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Terms of benchmarks that a task may hold in memory; more are joined by shuffling.
BROADCAST_TERMS = 1_000_000


def words(text):
    """Words of a text, A to Z lower-cased; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def phrases(items: DataFrame, length: int, id_col: str = "item_id",
            text_col: str = "text") -> DataFrame:
    """Every run of ``length`` words of each item: ``(item, phrase array<string>)``.

    An item with fewer words is one phrase, one without words has none.
    """
    split = items.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("w")) \
        .filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return (split.withColumn("start", F.explode(starts))
            .select("item", F.slice("w", F.col("start"), length).alias("phrase")).distinct())


def sized(terms: DataFrame, rows: int) -> DataFrame:
    """Mark a table of terms for broadcasting if its counted rows are few enough."""
    return F.broadcast(terms) if rows <= BROADCAST_TERMS else terms


def places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every word of every document with its place; the empty word after the last marks the end."""
    return (docs.select(F.col(id_col).alias("doc"),
                        F.concat(words(F.col(text_col)), F.array(F.lit(""))).alias("w"))
            .select("doc", "w", F.posexplode("w").alias("place", "term")))


def build_index(docs: DataFrame, looked_for: DataFrame, around: int, id_col: str = "doc_id",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Store the places of each phrase's rarest term.

    Returns the phrases with their rarest ``term`` and its ``offset``, and the
    index ``(term, doc, place, near)`` where ``near`` holds the terms up to
    ``around`` words before and after. The empty term's places are the numbers of
    words of all documents.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "term_index")
    distinct = looked_for.select("phrase").distinct()
    vocabulary = distinct.select(F.explode("phrase").alias("term")).distinct()
    n_terms = vocabulary.count()
    (places(docs, id_col, text_col).join(sized(vocabulary, n_terms), "term")
     .groupBy("term").count().write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    rarest = (distinct.select("phrase", F.posexplode("phrase").alias("offset", "term"))
              .join(counts, "term", "left")
              .groupBy("phrase").agg(F.min(F.struct(
                  F.coalesce("count", F.lit(0)).alias("n"), "offset", "term")).alias("x"))
              .select("phrase", "x.term", "x.offset"))
    rarest.write.parquet(f"{folder}/phrases")
    rarest = spark.read.parquet(f"{folder}/phrases")
    terms = rarest.select("term").union(spark.createDataFrame([("",)], "term string")).distinct()
    first = F.greatest(F.col("place") - around, F.lit(0))
    near = F.when(F.col("term") != "", F.slice(
        "w", first + 1, F.col("place") - first + around + 1))
    (places(docs, id_col, text_col).join(sized(terms, n_terms), "term")
     .select("term", "doc", "place", near.alias("near"))
     .write.parquet(f"{folder}/places"))
    return rarest, spark.read.parquet(f"{folder}/places")


def phrase_matches(rarest: DataFrame, index: DataFrame, around: int) -> DataFrame:
    """Exact matches ``(doc, start, phrase)`` of phrases of up to ``around`` + 1 words."""
    at = F.col("place") - F.col("offset")
    # Position of the phrase's first word among the stored neighbours, from 1.
    first = F.least("place", F.lit(around)) - F.col("offset") + 1
    return (index.join(sized(rarest, rarest.count()), "term")
            .filter(at >= 0)
            .filter(F.slice("near", first, F.size("phrase")) == F.col("phrase"))
            .select("doc", at.alias("start"), "phrase"))


def proximity_matches(rarest: DataFrame, index: DataFrame) -> DataFrame:
    """Places ``(doc, place, phrase)`` with all of a phrase's terms near its rarest one, in any order."""
    return (index.join(sized(rarest, rarest.count()), "term")
            .filter(F.size(F.array_except("phrase", "near")) == 0)
            .select("doc", "place", "phrase"))


def covered_words(matches: DataFrame) -> DataFrame:
    """Words of each document inside any match: ``(doc, n_hit)``."""
    spans = matches.select("doc", "start", (F.col("start") + F.size("phrase")).alias("end")) \
        .groupBy("doc", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(0))
    return (spans.withColumn("new", F.greatest(
        F.col("end") - F.greatest("start", reached), F.lit(0)))
        .groupBy("doc").agg(F.sum("new").alias("n_hit")))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """How much of each document repeats benchmark items, in runs of ``length`` words.

    Returns one row per input row: ``(id_col, n_words, n_hit, items)`` with the
    words inside any matching run and the sorted ids, as strings, of the items
    with one. Items shorter than ``length`` match as a whole. Rows that repeat an id
    count as one document each in ``n_words`` and share their matches.
    """
    looked_for = phrases(items, length, item_col, item_text_col)
    rarest, index = build_index(docs, looked_for, length - 1, id_col, text_col)
    matches = phrase_matches(rarest, index, length - 1)
    found = (matches.join(looked_for, "phrase").select("doc", F.col("item").cast("string"))
             .groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items")))
    hits = covered_words(matches).join(found, "doc", "left")
    return (index.filter(F.col("term") == "").join(hits, "doc", "left")
            .select(F.col("doc").alias(id_col), F.col("place").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
