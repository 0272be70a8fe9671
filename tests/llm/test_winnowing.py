import random

import pytest
import xxhash
from pyspark.sql import functions as F

from mrrlens.llm import winnowing as w


def fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    kept = w.kept_hashes(F.col("text"))
    return rows.select("id", kept.alias("kept")).select(
        "id", "kept", w.hashes_of(F.col("kept")).alias("hashes"), w.places_of(F.col("kept")).alias("places")
    ).orderBy("id").collect()


def plainly_winnowed(text):
    """Kept (place, hash) pairs of a text of letters, window by window."""
    grams = [text[i:i + w.GRAM] for i in range(max(1, len(text) - w.GRAM + 1))]
    digests = [xxhash.xxh64_digest(g.encode("utf-32-be"), 42) for g in grams]
    hashes = [int.from_bytes(d[:4], signed=True) for d in digests]
    kept = set()
    for start in range(max(1, len(hashes) - w.WINDOW + 1)):
        window = list(enumerate(hashes))[start:start + w.WINDOW]
        least = min(h for _, h in window)
        kept.add(max((i, h) for i, h in window if h == least))
    return sorted(kept)


def random_text(rng, letters, length):
    return "".join(rng.choice(letters) for _ in range(length))


@pytest.mark.parametrize("block", [w.BLOCK, 7])
def test_kept_hashes_match_plain_winnowing(spark, monkeypatch, block):
    """Of short, repetitive and long texts, also where these are taken in many blocks."""
    monkeypatch.setattr(w, "BLOCK", block)
    rng = random.Random(5)
    edge = w.GRAM + w.WINDOW
    texts = [random_text(rng, letters, n) for letters in ("a", "ab", "abcdefgh", "漢字é𝒳")
             for n in (1, w.GRAM - 1, w.GRAM, w.GRAM + 1, edge - 2, edge - 1, edge, edge + 7, 300)]
    for text, row in zip(texts, fingerprints(spark, texts), strict=True):
        assert list(zip(row.places, [k >> w.HASH_BITS for k in row.kept], strict=True)) == plainly_winnowed(text)


def test_one_more_character_leaves_most_hashes(spark):
    """Whatever the text's length and script, and whether words have spaces between them."""
    rng = random.Random(3)
    chinese = [chr(0x4E00 + i) for i in range(3000)]
    for letters in (chinese, "abcdefghijklmnopqrstuvwxyz     "):
        texts = [random_text(rng, letters, n) for n in (40, 100, 2000)]
        for text in texts:
            plain, before, after = fingerprints(spark, [text, "x" + text, text + "x"])
            for changed in (before, after):
                assert len(set(plain.hashes) & set(changed.hashes)) >= 0.6 * len(plain.hashes)
    short = random_text(rng, chinese, w.GRAM + w.WINDOW)
    a, b, c = fingerprints(spark, [short, "前" + short, short + "後"])
    assert set(a.hashes) <= set(b.hashes) and set(a.hashes) <= set(c.hashes)


def test_shared_passages_are_found(spark):
    rng = random.Random(8)
    passage = random_text(rng, "abcdefghijklmnop", w.WINDOW + w.GRAM - 1)
    a, b, other = fingerprints(spark, ["xyz " + passage + " q", passage + "zzzzz", passage[::-1]])
    assert set(a.hashes) & set(b.hashes) and not set(a.hashes) & set(other.hashes)


def test_line_ends_and_punctuation_do_not_count(spark):
    rng = random.Random(4)
    lines = [random_text(rng, [chr(0x4E00 + i) for i in range(3000)], 24) for _ in range(40)]
    a, b = fingerprints(spark, ["\n".join(lines), "。\n".join(lines) + "。"])
    assert a.kept == b.kept and a.kept


def test_odd_texts(spark):
    rows = fingerprints(spark, [None, "", " \n", "one", "one", "two", "?!", "漢" * 90000])
    assert [len(r.hashes) for r in rows] == [0, 0, 0, 1, 1, 1, 1, 1]
    assert rows[3][1:] == rows[4][1:] and rows[3].hashes != rows[5].hashes
    assert fingerprints(spark, []) == []
