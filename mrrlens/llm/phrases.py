"""Word collocations by partitioned frequent-phrase mining.

The corpus is dealt into shards. A phrase that occurs ``min_count`` times in all
occurs ``min_count / shards`` times or more in at least one shard, so each shard is
mined completely at that lower support, and the union of what is frequent in some
shard holds every frequent phrase. One more pass counts the union exactly over all texts.

A shard is mined by many tasks: first words and pairs of words, then phrases of three
and four words all of whose pairs are frequent in some shard. What was found reaches the
tasks as a bitmap of fixed size; a false hit only adds a phrase to count. Phrases are told
apart by two hashes of 64 bits within a task and by their text across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches
from mrrlens.llm.text_arrays import blocks_of, byte_values, word_bounds, word_hashes
from mrrlens.session import new_run_dir

UNKNOWN_LANGUAGE = "und"
MOST_WORDS = 4
# A-Z become lower case, a tab a space, and whatever ends a piece a line break.
UPPER, PIECE_ENDS = bytes(range(65, 91)), b".,;:!?\n\v\f\r"
PLAIN = bytes.maketrans(UPPER + b"\t" + PIECE_ENDS, UPPER.lower() + b" " + b"\n" * len(PIECE_ENDS))
VALUES = byte_values(1), byte_values(2)
# Leading bits of a phrase's key by which shards count it: enough for 10**12 different phrases. The first bits
# tell the range in which a key is counted, the other 32 are what is shuffled of it.
RANGE_BITS = 9
SHARD_BITS = RANGE_BITS + 32
# Keys that a task gathers before it passes them on.
MOST_KEYS = 1 << 22
NEXT_WORD, FINISH = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)
COUNTED = {"lang": pa.string(), "phrase": pa.string(), "n_words": pa.int32(), "f": pa.int64()}


class Words(NamedTuple):
    """Words of a block of texts: places, number of the piece, text and hash of its language."""

    block: bytes
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    language: np.ndarray
    hashes: list[np.ndarray]

    def keys(self, size: int, lane: int = 0) -> np.ndarray:
        """Key of the phrase of ``size`` words that begins at each word, for its language."""
        n = max(len(self.starts) - size + 1, 0)
        key = self.language[:n] + np.uint64(size)
        for k in range(size):
            key = key * NEXT_WORD + self.hashes[lane][k:n + k]
        key ^= key >> np.uint64(32)
        key *= FINISH
        return key ^ (key >> np.uint64(29))

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each on lie in one piece."""
        n = max(len(self.starts) - size + 1, 0)
        return self.piece[:n] == self.piece[size - 1:size - 1 + n]

    def phrase(self, word: int, size: int) -> str:
        """The phrase of ``size`` words that begins at ``word``, joined by single spaces."""
        return b" ".join(self.block[self.starts[i]:self.ends[i]]
                         for i in range(word, word + size)).decode("utf-8", "replace")


def words_of(batch: pa.RecordBatch, lanes: int = 1) -> Iterator[Words]:
    """The words of a batch of texts and languages, in blocks of bounded size."""
    texts, languages = batch.columns
    known = {x: xxhash.xxh64_intdigest(x) for x in languages.unique().to_pylist()}
    seeds = np.array([known[x] for x in languages.to_pylist()], np.uint64)
    plain = ((t.as_py() or "").encode("utf-8", "replace").translate(PLAIN) for t in texts)
    for numbers, places, block in blocks_of(plain, b"\n"):
        data = np.frombuffer(block, np.uint8)
        ends_piece = data == 10
        starts, ends = word_bounds((data != 32) & ~ends_piece)
        text = np.array(numbers, np.int64)[np.searchsorted(places, starts, side="right") - 1]
        piece = np.searchsorted(np.flatnonzero(ends_piece), starts)
        yield Words(block, starts, ends, piece, text, seeds[text],
                    [word_hashes(data, starts, ends, v) for v in VALUES[:lanes]])


def is_set(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys' places are set in a bitmap."""
    bits = np.uint64(len(bitmap).bit_length() + 5)
    place = keys >> (np.uint64(64) - bits)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bitmap_of(keys: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``2 ** bits`` places, those of the keys' leading bits set; it does not grow with the keys."""
    place = F.shiftrightunsigned("key", SHARD_BITS - bits)
    words = (keys.select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("mask")).toArrow())
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["mask"].to_numpy()
    return bitmap.view(np.uint64)


def key_ranges(keys: np.ndarray, most: int) -> pa.RecordBatch:
    """Keys of ``SHARD_BITS`` as one row a range, with 4 bytes for each occurrence of a key up to ``most``."""
    keys = np.sort(keys)
    keys = keys[np.concatenate((np.ones(min(len(keys), most), bool), keys[most:] != keys[:-most]))]
    ranges = np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64)
    places = 4 * np.searchsorted(keys, ranges << np.uint64(32)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(ranges) - 1, [
        None, pa.py_buffer(places), pa.py_buffer(keys.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(ranges[:-1].astype(np.int32)), packed], ["range", "keys"])


def frequent_somewhere(docs: DataFrame, sizes: tuple[int, ...], support: int, shards: int,
                       pairs: np.ndarray | None = None) -> DataFrame:
    """Keys, cut to ``SHARD_BITS``, of the phrases that occur ``support`` times in some shard.

    Phrases that share a key are counted together, so none that is frequent is missed.
    With ``pairs``, only phrases all of whose word pairs are set in it are counted: others cannot be frequent.
    """
    shared = None if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def keys_of(words):
        good = None if shared is None else is_set(shared.value, words.keys(2)) & words.whole(2)
        for size in sizes:
            keep = words.whole(size)
            if good is not None:
                for k in range(size - 1):
                    keep &= good[k:k + len(keep)]
            yield words.keys(size)[keep] >> np.uint64(64 - SHARD_BITS)

    def gather(batches):
        found, held = [], 0
        for batch in batches:
            for words in words_of(batch):
                found += keys_of(words)
                held += sum(map(len, found[-len(sizes):]))
                if held >= MOST_KEYS:
                    yield key_ranges(np.concatenate(found), support)
                    found, held = [], 0
        if held:
            yield key_ranges(np.concatenate(found), support)

    def count(group, rows):
        keys, counts = np.unique(np.concatenate(
            [np.frombuffer(k.as_buffer(), np.uint32) for k in rows["keys"]]), return_counts=True)
        often = keys[counts >= support].astype(np.int64) + (group[1].as_py() << 32)
        return pa.table({"key": often})

    # Tasks are dealt to the shards in turn.
    return (map_batches(docs, gather, "range int, keys binary").filter(F.length("keys") > 0)
            .groupBy((F.spark_partition_id() % shards).alias("shard"), "range").applyInArrow(count, "key long"))


def exact_counts(docs: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Occurrences of every candidate phrase: ``(lang, phrase, n_words, f)``.

    The row of a language with an empty phrase of 0 words counts all its words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def count(batches):
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for words in words_of(batch, lanes=2):
                rows = []
                texts, totals = np.unique(words.text, return_counts=True)
                rows += [(languages[t], "", 0, n) for t, n in zip(texts, totals.tolist(), strict=True)]
                for size in range(1, MOST_WORDS + 1):
                    keys = words.keys(size)
                    at = np.flatnonzero(is_set(shared.value, keys) & words.whole(size))
                    first, second = keys[at], words.keys(size, lane=1)[at]
                    order = np.argsort(first, kind="stable")
                    at, first, second = at[order], first[order], second[order]
                    new = np.flatnonzero(np.concatenate((
                        np.ones(min(len(at), 1), bool), (first[1:] != first[:-1]) | (second[1:] != second[:-1]))))
                    counts = np.diff(new, append=len(at))
                    rows += [(languages[words.text[i]], words.phrase(i, size), size, n)
                             for i, n in zip(at[new].tolist(), counts.tolist(), strict=True)]
                columns = list(zip(*rows, strict=True)) or [()] * len(COUNTED)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, COUNTED.values(), strict=True)], list(COUNTED))

    return (map_batches(docs, count, "lang string, phrase string, n_words int, f long")
            .groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f")))


def frequent_phrases(docs: DataFrame, min_count: int = 30, shards: int = 3, bitmap_bits: int = 27,
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all phrases of up to four words that occur ``min_count`` times in a language.

    Returns ``(lang, phrase, n_words, f)``; the empty phrase counts a language's words. NULL texts are
    empty, and a NULL language is ``und``. ``bitmap_bits`` sizes the bitmap of candidates (2**27: 16 MB):
    a larger one spares larger corpora needless counting and never changes the result. Neither does
    ``shards``; as every shard is mined by many tasks, a few are enough, and the fewer, the higher their support.
    """
    texts = docs.select(F.col(text_col).alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    support = math.ceil(min_count / shards)
    short = bitmap_of(frequent_somewhere(texts, (1, 2), support, shards), bitmap_bits)
    long = bitmap_of(frequent_somewhere(texts, (3, 4), support, shards, pairs=short), bitmap_bits)
    return exact_counts(texts, short | long).filter((F.col("f") >= min_count) | (F.col("n_words") == 0))


def scored(counts: DataFrame, scale: int = 2_000_000) -> DataFrame:
    """Phrases of two words and more with their lowest-scoring cut: ``(lang, phrase, a, l, r, score)``.

    The score of a cut is ``scale * a / (l + r)``, rounded down, for the counts ``a`` of the phrase and
    ``l``, ``r`` of its two parts; of equal scores the earliest cut counts.
    """
    words = F.split("phrase", " ")
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    cuts = (counts.filter("n_words > 1")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumns({"left": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
                          "right": F.array_join(F.slice(words, F.col("k") + 1, F.col("n_words")), " ")}))
    joined = (cuts.join(parts.withColumnsRenamed({"part": "left", "part_f": "l"}), ["lang", "left"])
              .join(parts.withColumnsRenamed({"part": "right", "part_f": "r"}), ["lang", "right"]))
    score = F.expr(f"cast(f as decimal(20,0)) * {scale} div (cast(l as decimal(20,0)) + r)")
    return (joined.groupBy("lang", "phrase", F.col("f").alias("a"))
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def covered(counts: DataFrame, percent: int = 80) -> DataFrame:
    """Phrases that mostly occur within one longer phrase: ``(lang, phrase)``.

    A phrase is covered if a longer candidate that holds it occurs ``percent`` of a hundred times as often.
    """
    words, size = F.split("phrase", " "), F.col("n_words")
    inner = F.expr("flatten(transform(sequence(2, n_words - 1), size -> transform("
                   "sequence(1, n_words - size + 1), start -> array_join(slice(words, start, size), ' '))))")
    longer = (counts.filter(size > 2).withColumn("words", words)
              .select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer_f")))
    wide = "decimal(20,0)"
    return (counts.join(longer, ["lang", "phrase"])
            .filter(F.col("longer_f").cast(wide) * 100 >= F.col("f").cast(wide) * percent)
            .select("lang", "phrase"))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 30, **settings) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most often for their frequency.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``: the phrase's count, its parts' at the lowest-scoring
    cut, and the language's number of words. Equal scores are ordered by count, then by the phrase's
    bytes. ``settings`` are those of ``frequent_phrases``. No documents give no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrase_counts")
    frequent_phrases(docs, min_count, **settings).write.parquet(folder)
    counts = spark.read.parquet(folder)
    phrases = counts.filter("n_words > 0")
    totals = counts.filter("n_words = 0").select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored(phrases).join(covered(phrases), ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
