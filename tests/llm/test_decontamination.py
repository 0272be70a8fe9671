import random
import re

from mrrlens.llm import decontamination as dc

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def plain_contamination(docs, items, n):
    out = []
    for doc, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for item, item_text in items:
            v = plain_words(item_text)
            for phrase in {tuple(v[i:i + n]) for i in range(max(1, len(v) - n + 1))} if v else ():
                for i in range(len(w) - len(phrase) + 1):
                    if tuple(w[i:i + len(phrase)]) == phrase:
                        hit |= set(range(i, i + len(phrase)))
                        found.add(str(item))
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    terms = ["a", "b", "the", "Élan", "x9", "日本", "of"]
    text = lambda n: " ".join(rng.choice(terms) + rng.choice(["", ".", "\n", "!"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 3, 4, 6, 9]))) for i in range(25)] + [(99, None), (7, "A b")]
    docs = [(i, text(rng.randrange(60))) for i in range(60)] + [(100, None), (101, ""), (102, "?!")]
    docs += [(103, "pre " + items[5][1] + " post"), (104, "the " * 3000)]
    for n in (1, 3, 4):
        got = dc.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"), n)
        assert sorted((tuple(r) for r in got.collect()), key=str) == plain_contamination(docs, items, n)


def test_proximity_ignores_order(spark):
    docs = spark.createDataFrame([(1, "big x red y dog"), (2, "red dog"), (3, "dog z big red")],
                                 "doc_id long, text string")
    looked_for = dc.phrases(spark.createDataFrame([(1, "big red dog")], "item_id long, text string"), 3)
    rarest, index = dc.build_index(docs, looked_for, 4)
    assert {r.doc for r in dc.proximity_matches(rarest, index).collect()} == {1, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert dc.contamination(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in dc.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
