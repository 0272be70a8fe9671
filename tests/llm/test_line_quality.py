import itertools

import numpy as np
from pyspark.sql import functions as F

from mrrlens.llm.line_quality import (
    fit_chain,
    line_features,
    line_scores,
    marginals,
    score_documents,
    train_chain,
)

DOCS = "doc_id long, text string, quality int, score int"


def test_marginals_equal_all_labellings():
    """Forward-backward gives what adding up every labelling of every text gives."""
    draw = np.random.default_rng(1)
    counts, follows = np.array([3, 1, 5, 2]), draw.normal(size=(2, 2))
    good = draw.normal(size=counts.sum()) * 3
    want, pairs, start = [], np.zeros((2, 2)), 0
    for n in counts:
        total, at, both = 0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(good[start + i] * y for i, y in enumerate(labels))
                            + sum(follows[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            at += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                both[a, b] += weight
        want += list(at / total)
        pairs += both / total
        start += n
    got, expected = marginals(good, follows, counts)
    assert np.allclose(got, want) and np.allclose(expected, pairs)


def test_features_of_lines():
    features, sizes, counts = line_features(["Go go GO!!\n\nab ab ab 12", None, "", "é" * 1_500_000 + "\nend"])
    assert counts.tolist() == [3, 1, 1, 2] and sizes.tolist() == [10, 1, 11, 1, 1, 3_000_000, 3]
    assert np.isclose(features[0, 2], 3 / 10) and np.isclose(features[2, 3], 2 / 11)
    assert np.isclose(features[2, 7], 2 / 4) and features[1, 9] == features[3, 9] == 1


def test_a_bad_part_is_found_by_its_lines():
    clean = "The house stands on a hill, near the river."
    junk = "BUY!!! $$$ ### NOW!!! %%% !!!"
    texts = [clean, junk] * 30 + ["\n".join([clean] * 6), "\n".join([junk] * 6)] * 10
    features, _, counts = line_features(texts)
    chain = fit_chain(features, counts, np.array([1, 0] * 40))
    good, _, _ = line_scores(["\n".join([clean] * 8 + [junk] * 8)], chain)
    assert good[0] > 0.9 and good[-1] < 0.1


def test_held_out_quality(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held_out = F.col("doc_id") % 3 == 1
    chain = train_chain(docs, labels.filter(~held_out))
    scores = score_documents(docs.filter(held_out), chain).join(labels, "doc_id").collect()
    bad = [r.score for r in scores if r.quality == 0]
    good = [r.score for r in scores if r.quality == 1]
    area = np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good])
    right = np.mean([(r.score >= 0.5) == r.quality for r in scores])
    assert area > 0.95 and right > 0.95, (area, right)


def test_odd_rows(spark):
    rows = [(1, None, 1, 5), (2, "", None, 5), (3, "a\n" * 3000, 0, 5), (3, "a\n" * 3000, 0, 5), (None, "ok", 1, 5)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.dropDuplicates(["doc_id"]).select("doc_id", "quality")
    for chain in (train_chain(docs, labels), train_chain(docs, labels.filter("quality = 1"))):
        got = sorted(map(tuple, score_documents(docs, chain).select("doc_id", "score").collect()), key=repr)
        assert len(got) == 5 and all(0 <= s <= 1 for _, s in got)
        assert got[0][1] == got[1][1] if chain is None else got[2] == got[3]
    none = spark.createDataFrame([], DOCS)
    assert train_chain(none, none) is None and score_documents(none, None).collect() == []
