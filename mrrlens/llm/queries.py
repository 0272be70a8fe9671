"""Runnable corpus queries: each takes (spark, data_dir) and reads its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlens.llm import (
    bpe,
    decontamination,
    html_text,
    language_id,
    line_quality,
    phrases,
    secrets,
    sharding,
    simhash,
    token_counts,
    url_templates,
)
from mrrlens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests."""
    return bpe.round_trip_digests(read(spark, data_dir, "documents"),
                                  bpe.tokenizer_path(bpe.WORD_TOKENIZER))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out.

    A quarter of the documents, by a checksum of their id, is held out of the
    training to measure accuracy on.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = read(spark, data_dir, "documents")
    filters = language_id.train_filters(docs.filter(~held_out))
    return (language_id.identify_languages(docs, filters)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds a 4096-token context."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"),
                                     bpe.tokenizer_path(token_counts.PIECE_TOKENIZER))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return (sharding.shard_rows(docs, 40, "doc_id")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a run of ten words of a benchmark item."""
    found = decontamination.contamination(read(spark, data_dir, "documents"),
                                          read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


# Rules on where pages may come from: host and path prefix, and what they decide.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules for its URL, else by its host's path templates."""
    return url_templates.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document with the forest's verdict; values only as digests."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "place", F.length("value").alias("n_chars"),
                        F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most often for their frequency."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out.

    A third of the documents, by a checksum of their id, is held out of the training to
    measure accuracy on.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = read(spark, data_dir, "documents")
    chain = line_quality.train_chain(docs, read(spark, data_dir, "labels").filter(~held_out))
    return line_quality.score_documents(docs, chain).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
