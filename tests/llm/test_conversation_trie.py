import hashlib
import random
from collections import defaultdict

import pytest

from mrrlens.llm import conversation_trie
from mrrlens.llm.conversation_trie import build_trie
from mrrlens.llm.digests import id_list_digests

TURNS = "conv_id long, turn long, role string, text string, node int, depth string"


def plain_trie(rows, ids=()):
    """Every node by a plain loop over all beginnings of all conversations."""
    convs = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = []
    for path, inside in members.items():
        below = [p for p in members if p[:len(path)] == path]
        out.append((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    sorted(c for c in inside if convs[c] == path)))
    return sorted(out, key=repr)


def built(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    trie = build_trie(turns, ids)
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r.node].append(r.conv_id)
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
                    sorted(ends[r.node])) for r in trie.nodes.collect()), key=repr)


def shared_beginnings():
    """Made-up chats that branch at all depths; some are equal, some begin others, one is long."""
    draw = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 7, 8, 9, 16, 17, 25])):
            text = draw.choice(["é", "b"]) if draw.random() < 0.12 else "same"
            rows.append((conv * 7, turn, draw.choice(["user"] * 9 + [None]), text))
    return rows


def test_equals_a_plain_trie(spark):
    rows = shared_beginnings()
    assert built(spark, rows) == plain_trie(rows)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 5, None, None), (1, 3, "", ""), (2, 0, "user", "a"), (2, 1, None, ""),
            (2, 9, "", None), (None, 0, "user", "a"), (3, 0, "use", "ra"), (4, 0, "user", "a" * 100_000)]
    ids = [1, 7, 8, None]
    assert built(spark, rows, ids) == plain_trie(rows, [7, 8])
    assert built(spark, rows + [(5, 1, "user", "a")] * 3, ids) == plain_trie(rows + [(5, 1, "user", "a")] * 3, [7, 8])


def test_no_rows(spark):
    assert built(spark, []) == []
    assert built(spark, [], [4, 2]) == [(2, 0, None, 2, 0, 1, 0, [2, 4])]


@pytest.mark.parametrize("stretch", [3, 10_000])
def test_long_conversations_are_ordered_in_parts(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    turns = [(1, t, "user", str(t)) for t in (None, -4, 0, 1, 2, 3, 11, 12, 500)]
    rows = spark.createDataFrame([(*t, 1, "x") for t in reversed(turns)], TURNS)
    placed = conversation_trie.with_places(rows).orderBy("place").collect()
    assert [(r.place, r.turn) for r in placed] == list(enumerate(t[1] for t in turns))


def test_digests_of_long_id_lists(spark):
    groups = {"a": range(0, 5000, 2), "b": [7], None: [3000, 12, 9, 100_000]}
    rows = spark.createDataFrame([(g, i) for g, ids in groups.items() for i in ids], "g string, i long")
    got = {r.g: r.sha256 for r in id_list_digests(rows.repartition(3), "g", "i").collect()}
    assert got == {g: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
                   for g, ids in groups.items()}
