"""Language identification with language-bitmask n-gram filters.

One Bloom filter answers for all languages at once: its slots hold one bit per
language, and the AND of an n-gram's slots is the set of languages that contain
it. A text's hits are counted per language, corrected for the hits that a
filter as full as that language's gives by chance, and the largest count decides.

An n-gram belongs to a language if enough of its training texts contain it,
compared with the other languages; n-grams run over letters and word edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches
from mrrlens.llm.arrow_maps import text_slices, texts_of

UNKNOWN = "und"
GRAM = 4
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
# Languages that share one filter word.
WORD_BITS = 64
SLICE_CHARS = 500_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, the text each belongs to, and letters per text.

    Letters are lower-cased; everything between two words is one word edge,
    as are both ends of a text.
    """
    lowered = [t.lower() for t in texts]
    lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered)) + 2
    points = np.frombuffer(" ".join(["", *(t + " " for t in lowered)]).encode(
        "utf-32-le", "surrogatepass"), dtype="<u4")[:lengths.sum()]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    is_letter = letters()[points]
    n_letters = np.bincount(owner[is_letter], minlength=len(texts))
    start = np.r_[True, owner[1:] != owner[:-1]]
    keep = is_letter | start
    keep[1:] |= is_letter[:-1]
    points = np.where(is_letter, points, 0)[keep].astype(np.uint64)
    owner = owner[keep]
    if len(points) < GRAM:
        return np.empty(0, np.uint64), np.empty(0, np.int32), n_letters
    n = len(points) - GRAM + 1
    hashes = points[:n].copy()
    for i in range(1, GRAM):
        hashes = hashes * np.uint64(0x100000001B3) + points[i:n + i]
    whole = owner[:n] == owner[GRAM - 1:]
    return hashes[whole], owner[:n][whole], n_letters


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages, sliced by bit: ``slots[w, i]`` holds languages 64w to 64w+63."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray

    def counts(self, hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
        """Hits per text and language, less those expected by chance."""
        shift = np.uint64(64 - int(self.slots.shape[1]).bit_length() + 1)
        places = [(hashes * np.uint64(p)) >> shift for p in PROBES]
        total = np.bincount(owner, minlength=n_texts)
        edges = np.searchsorted(owner, np.arange(n_texts + 1))
        out = np.zeros((n_texts, len(self.languages)))
        for i in range(len(self.languages)):
            if i % WORD_BITS == 0:
                word = self.slots[i // WORD_BITS]
                masks = word[places[0]]
                for p in places[1:]:
                    masks &= word[p]
            bits = (masks >> masks.dtype.type(i % WORD_BITS)) & masks.dtype.type(1)
            hits = np.diff(np.r_[0, np.cumsum(bits, dtype=np.int64)][edges])
            out[:, i] = np.maximum(0, (hits - total * self.chance[i]) / (1 - self.chance[i]))
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[int], list[float]]:
        """Language and share of the evidence for each text; ties go to the more common one.

        Also the number of the text's n-grams and the share of them that the language contains.
        """
        hashes, owner, n_letters = grams(texts)
        n_grams = np.bincount(owner, minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), n_grams.tolist(), [0.0] * len(texts)
        counts = self.counts(hashes, owner, len(texts))
        total = counts.sum(axis=1)
        best = counts.argmax(axis=1)
        score = counts.max(axis=1) / np.where(total > 0, total, 1)
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best, n_letters, strict=True)],
                np.where(n_letters > 0, score, 0.0).tolist(), n_grams.tolist(),
                (counts.max(axis=1) / np.maximum(n_grams, 1)).tolist())


def build_filters(languages: tuple[str, ...], gram_masks: list[tuple[int, list[int]]]) -> LanguageFilters:
    """Filters from (n-gram hash, indexes of the languages that contain it)."""
    size = 1 << max(10, (16 * max(1, len(gram_masks))).bit_length())
    kind = np.uint8 if len(languages) <= 8 else np.uint64
    slots = np.zeros((-(-len(languages) // WORD_BITS), size), dtype=kind)
    hashes = np.array([h for h, _ in gram_masks], dtype=np.int64).view(np.uint64)
    shift = np.uint64(64 - size.bit_length() + 1)
    for i in range(len(languages)):
        mine = hashes[np.array([i in m for _, m in gram_masks], dtype=bool)]
        for p in PROBES:
            slots[i // WORD_BITS, (mine * np.uint64(p)) >> shift] |= kind(1 << (i % WORD_BITS))
    full = [np.mean((slots[i // WORD_BITS] >> kind(i % WORD_BITS)) & kind(1))
            for i in range(len(languages))]
    return LanguageFilters(languages, slots, np.array(full) ** len(PROBES))


def train_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  docs_per_language: int = 3000, min_share: float = 0.01,
                  min_ratio: float = 0.3) -> LanguageFilters:
    """Learn the filters from labelled texts; rows without text or language are left out.

    About ``docs_per_language`` texts of each language are used at most, chosen
    by a hash of the text, copies once. A language contains an n-gram if at least
    ``min_share`` of its texts do, and at least ``min_ratio`` times the share in
    the language where the n-gram is most common. Without labelled texts, the
    filters know no language.
    """
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .dropna()
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return build_filters((), [])
    languages = tuple(sorted(sizes, key=lambda x: (-sizes[x], x)))
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for lang in languages for x in (
        lang, min(1.0, docs_per_language / sizes[lang]))))
    sample = labelled.filter(part < share[F.col("lang")]).dropDuplicates(["lang", "text"])

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            texts = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                for part in text_slices(texts[langs == lang].tolist(), SLICE_CHARS):
                    hashes, owner, _ = grams(part)
                    order = np.lexsort((owner, hashes))
                    hashes, owner = hashes[order], owner[order]
                    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
                    found, docs = np.unique(np.delete(hashes, np.flatnonzero(again) + 1),
                                            return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()),
                         pa.array(found.view(np.int64)), pa.array(docs.astype(np.int64))],
                        ["lang", "gram", "docs"])

    used = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    n_used = F.create_map(*(F.lit(x) for lang in languages for x in (lang, used.get(lang, 1))))
    number = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))
    shares = (map_batches(sample, count, "lang string, gram long, docs long")
              .groupBy("gram", "lang").agg(F.sum("docs").alias("docs"))
              .select("gram", number[F.col("lang")].alias("number"),
                      (F.col("docs") / n_used[F.col("lang")]).alias("share"))
              .filter(F.col("share") >= min_share))
    # The number of n-grams in so large a share of texts is bounded by the texts' length, not number.
    rows = (shares.groupBy("gram")
            .agg(F.collect_list(F.struct("number", "share")).alias("found"), F.max("share").alias("most"))
            .select("gram", F.expr(
                f"transform(filter(found, x -> x.share >= {min_ratio} * most), x -> x.number)")
                .alias("numbers"))
            .collect())
    return build_filters(languages, [(r.gram, r.numbers) for r in rows])


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``(id_col, lang_pred, score, n_grams, known)``, one row per input row.

    ``score`` is the winner's share of all languages' corrected hits, from 0 to
    1. NULL texts and texts without a letter are ``und`` with score 0. ``known`` is the share of the
    text's ``n_grams`` that the winner contains: next to none in a language that was never learned.
    """
    def predict(batches):
        for batch in batches:
            found = [[], [], [], []]
            for part in text_slices(texts_of(batch.column(1)), SLICE_CHARS):
                for column, values in zip(found, filters.predict(part), strict=True):
                    column += values
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, found, kinds)], [id_col, "lang_pred", "score", "n_grams", "known"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col), predict,
        f"`{id_col}` {kind}, lang_pred string, score double, n_grams long, known double")
