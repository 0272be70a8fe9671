"""Prepare a document corpus for training: five stages, each stored before the next.

1. Language ID: documents in no known language go.
2. Near duplicates: one document of each group stays.
3. Benchmark decontamination: documents that repeat benchmark passages go.
4. Secret scan: secrets are replaced in the texts.
5. Encoding: every text becomes token ids.

A stage takes (spark, documents, data_dir) and works on all that the one before
kept. All but the last return the columns of the documents. Documents without a
doc_id or text go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlens.llm import bpe, decontamination, language_id, secrets, simhash
from mrrlens.llm.queries import read
from mrrlens.session import new_run_dir


# N-grams from which a text's language can be told to be unknown, and the share that a learned language has.
ENOUGH_GRAMS, LEAST_KNOWN = 50, 0.25


def keep_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is among ``ids``."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in a language that no labelled document is in.

    A language is unknown if next to none of the text's n-grams occur in a learned one. Short texts
    have too few n-grams to tell and stay.
    """
    filters = language_id.train_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, filters)
    return keep_rows(docs, found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (
        (F.col("n_grams") < ENOUGH_GRAMS) | (F.col("known") >= LEAST_KNOWN))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; repeated rows once."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    return keep_rows(docs, groups.filter("doc_id = component_id")).dropDuplicates(["doc_id"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a run of ten words with a benchmark item."""
    found = decontamination.contamination(docs, read(spark, data_dir, "benchmark"))
    return keep_rows(docs, found.filter("n_hit = 0"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document goes."""
    cleaned = secrets.redact(docs, secrets.find_secrets(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``(doc_id, tokens, n_tokens)``."""
    path = bpe.tokenizer_path(bpe.WORD_TOKENIZER)
    return bpe.count_tokens(bpe.encode_documents(docs, path))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the session's shared folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
