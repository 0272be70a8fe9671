import random
import re
from collections import Counter

import numpy as np

from mrrlens.llm.phrases import collocations, frequent_phrases, key_ranges

DOCS = "doc_id long, text string, lang string, count int, phrase string"


def counted(rows):
    """Occurrences of all phrases of up to four words per language, by a plain loop."""
    found = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            found[lang or "und", ()] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang or "und", tuple(words[i:i + size])] += 1
    return found


def ranked(rows, top, min_count):
    f = counted(rows)
    many = {k: n for k, n in f.items() if len(k[1]) > 1 and n >= min_count}
    out = {}
    for (lang, words), a in many.items():
        if any(x == lang and len(longer) > len(words) and 100 * n >= 80 * a
               and any(longer[i:i + len(words)] == words for i in range(len(longer)))
               for (x, longer), n in many.items()):
            continue
        cuts = [(2_000_000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, f[lang, ()], -s)
                  for lang, rows in out.items() for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top]))


def odd_texts():
    """Made-up texts of few words, with odd spacing, letters, pieces and copies."""
    draw = random.Random(5)
    words = ["The", "the", "of", "straße", "ÉCOLE", "école", "new", "york", " x", "日本", "a", "b-c"]
    rows = []
    for _ in range(120):
        text = "".join(draw.choice(words) + draw.choice([" "] * 8 + ["  ", "\t", ". ", "\n", "!?", "\r\n"])
                       for _ in range(draw.randrange(60)))
        rows.append((text, draw.choice(["en", "en", "en", "de", None])))
    return rows + rows[:30] + [(None, "en"), ("", None), ("...", "fr"), ("word", "fr"), ("long " * 5000, "de")]


def test_equals_a_plain_count(spark):
    rows = odd_texts()
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], DOCS).repartition(5)
    for shards, top in ((4, 25), (1, 1000)):
        got = sorted(map(tuple, collocations(docs, top=top, min_count=8, shards=shards).collect()))
        assert got == ranked(rows, top, 8) and got


def test_a_tiny_bitmap_changes_nothing(spark):
    """With most places of the bitmap taken, more phrases are counted; the result stays."""
    rows = odd_texts()
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], DOCS)
    got = {(r.lang, r.phrase): r.f for r in frequent_phrases(docs, 8, bitmap_bits=8).collect()}
    assert got == {(lang, " ".join(w)): n for (lang, w), n in counted(rows).items()
                   if n >= 8 or (not w and n)}


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, None, None)], DOCS)).collect() == []


def test_a_key_is_shuffled_in_four_bytes():
    """Made-up keys, one of them very frequent: each is passed on as often as the support asks for, in few rows."""
    keys = np.random.default_rng(3).integers(0, 1 << 41, 50_000).astype(np.uint64)
    rows = key_ranges(np.concatenate((keys, np.repeat(keys[:1], 1000))), most=10)
    assert rows.num_rows == 512 and sum(len(k) for k in rows["keys"].to_pylist()) == 4 * (50_000 + 9)
    again = [(r << 32) + k for r, packed in zip(*rows.to_pydict().values(), strict=True)
             for k in np.frombuffer(packed, np.uint32).tolist()]
    assert again == sorted(keys.tolist() + keys[:1].tolist() * 9)
