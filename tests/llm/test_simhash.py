import random

import numpy as np
import xxhash

from mrrlens.llm import simhash
from mrrlens.llm.components import connected_components

DOCS = "doc_id long, text string, component_id string"


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, most):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= most and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_match_the_definition():
    texts = ["", " \t\n", "One", "one TWO", "a b c", "É é b\x0bc d", "x " * 1000, "a\xa0b c d e",
             " ".join(str(i) for i in range(700))]
    assert simhash.fingerprints_of(texts, 3).tolist() == [plain_fingerprint(t) for t in texts]


def clusters(n_centres, per_centre, seed=1):
    """Made-up fingerprints around a few centres."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_centres):
        value = rng.getrandbits(64)
        for _ in range(per_centre):
            out.append(value)
            if rng.random() < 0.7:
                value ^= 1 << rng.randrange(64)
            if rng.random() < 0.5:
                value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    return out


def test_trie_join_finds_all_links():
    values = np.unique(np.array(clusters(40, 12), dtype=np.uint64))
    top = values >> np.uint64(60)
    want = {(i, j) for j in range(len(values)) for i in range(j)
            if top[i] == top[j] and int(values[i] ^ values[j]).bit_count() <= 2}
    got = [(int(i), int(j)) for a, b in simhash.trie_links(values, 4, 2)
           for i, j in zip(a, b, strict=True)]
    assert len(got) == len(set(got))
    assert {tuple(sorted(p)) for p in got} == want


def test_split_subtries_lose_no_link(spark):
    values = sorted({*clusters(30, 10, seed=2), 0, 1, 3, 2**64 - 1, 2**63})
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    want = plain_groups(values, 2)
    for size in (1, 4, 10**6):
        links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 2, size)
        found = {r.node: r.component for r in connected_components(links).collect()}
        got = [found.get(v, v) for v, in signed]
        assert [got.index(g) for g in got] == [want.index(g) for g in want]


def test_groups_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base, None), (9, base.upper(), "y"), (7, base + " end", ""),
            (1, None, ""), (2, "", ""), (2, "", ""), (8, "something else here entirely", ""),
            (4, "long " * 50_000, "")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(
        spark.createDataFrame(rows, DOCS)).collect()}
    values = [int(plain_fingerprint(t)) for _, t, _ in rows]
    groups = plain_groups(values, 2)
    for (doc, _, _), value, group in zip(rows, values, groups, strict=True):
        smallest = min(r[0] for r, g in zip(rows, groups, strict=True) if g == group)
        assert got[doc] == (f"{value:016x}", smallest)
    empty = simhash.near_duplicate_groups(spark.createDataFrame([], DOCS))
    assert empty.collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    found = connected_components(links)
    assert {r.component for r in found.collect()} == {0}
    assert found.count() == 300
