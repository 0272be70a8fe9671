"""Quality of documents from a linear-chain conditional random field over their lines.

Each line is good or bad. Its features are counts over its own bytes and words and those of the
lines before and after it; the chain adds how likely good and bad lines follow each other. The
share of a document's text that lies in good lines, by the lines' marginal probabilities, is its
quality.

Labels exist for documents only, so in training every line carries its document's label.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches
from mrrlens.llm.text_arrays import blocks_of, byte_values, word_bounds, word_hashes

VALUES = byte_values(3)
SENTENCE = np.isin(np.arange(256), list(b".,;:'\"?-()"))
UPPER, DIGIT = (np.isin(np.arange(256), list(range(*r))) for r in ((65, 91), (48, 58)))
LETTER = UPPER | np.isin(np.arange(256), list(range(97, 123))) | (np.arange(256) >= 128)
SYMBOL = ~(SENTENCE | DIGIT | LETTER) & (np.arange(256) > 32)
# Of each line: text size, mean word length, shares of bytes by kind and doubled, shares of words that
# repeat the word before or any word of the line, and whether the line is empty or repeats the one before.
N_FEATURES = 11


class Chain(NamedTuple):
    """Weights of the model: features' centre, scale and weight for good lines, and of two labels in a row."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    follows: np.ndarray


def line_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and size of every line of the texts, and the number of lines of each text."""
    found, sizes, counts = [], [], np.zeros(len(texts), np.int64)
    for numbers, places, block in blocks_of(((t or "").encode("utf-8", "replace") for t in texts), b"\n"):
        data = np.frombuffer(block + b"\n", np.uint8)
        ends = np.flatnonzero(data == 10)
        starts = np.concatenate((np.zeros(1, np.int64), ends[:-1] + 1))
        counts += np.bincount(np.array(numbers)[np.searchsorted(places, starts, side="right") - 1],
                              minlength=len(texts))
        size = np.maximum(ends - starts, 1)
        same = np.concatenate((np.zeros(1, bool), data[1:] == data[:-1]))

        def share(is_kind, starts=starts, size=size):
            return np.add.reduceat(is_kind, starts, dtype=np.int64) / size

        first, last = word_bounds(data > 32)
        hashes = word_hashes(data, first, last, VALUES)
        line = np.searchsorted(ends, first)
        words = np.bincount(line, minlength=len(ends))
        many = np.maximum(words, 1)
        next_same = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
        order = np.lexsort((hashes, line))
        again = (hashes[order][1:] == hashes[order][:-1]) & (line[order][1:] == line[order][:-1])
        whole = np.zeros(len(ends), np.uint64)
        np.add.at(whole, line, hashes * (np.arange(len(line)) - np.searchsorted(line, line) + 1).astype(np.uint64))
        found.append(np.column_stack((
            np.log1p(size), np.minimum(size / many, 50), share(UPPER[data]), share(DIGIT[data]), share(SENTENCE[data]),
            share(SYMBOL[data]), share(same & ~LETTER[data]),
            np.bincount(line[1:][next_same], minlength=len(ends)) / many,
            np.bincount(line[order][1:][again], minlength=len(ends)) / many,
            words == 0, np.concatenate((np.zeros(1, bool), (whole[1:] == whole[:-1]) & (words[1:] > 0))),
        )).astype(np.float32))
        sizes.append(size)
    if not found:
        return np.zeros((0, N_FEATURES), np.float32), np.zeros(0, np.int64), counts
    return np.concatenate(found), np.concatenate(sizes), counts


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its text, and a constant."""
    first = np.cumsum(counts) - counts
    before = np.concatenate((np.zeros_like(features[:1]), features[:-1]))
    after = np.concatenate((features[1:], np.zeros_like(features[:1])))
    before[first], after[first + counts - 1] = 0, 0
    return np.column_stack((features, before, after, np.ones(len(features), np.float32)))


def marginals(good: np.ndarray, follows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected numbers of two labels in a row, by forward-backward.

    ``good`` is a line's score for being good, a bad line's is 0. All texts advance together, line by line.
    """
    step = np.exp(follows)
    own = np.stack((np.exp(-np.maximum(good, 0)), np.exp(np.minimum(good, 0))), axis=1)
    order = np.argsort(-counts, kind="stable")
    first, counts = (np.cumsum(counts) - counts)[order], counts[order]
    forward, backward = own.copy(), np.ones_like(own)
    active = [int(np.searchsorted(-counts, -k, side="left")) for k in range(int(counts.max(initial=0)))]
    forward[first] /= forward[first].sum(axis=1, keepdims=True)
    for k, n in enumerate(active[1:], 1):
        at = first[:n] + k
        reach = (forward[at - 1] @ step) * own[at]
        forward[at] = reach / reach.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for k, n in reversed(list(enumerate(active[1:], 1))):
        at = first[:n] + k
        ahead = own[at] * backward[at]
        reach = ahead @ step.T
        both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = reach / reach.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), pairs


def fit_chain(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 150,
              penalty: float = 1e-3) -> Chain:
    """Maximise the likelihood of the texts' labels (0 or 1) by gradient steps with momentum (Adam)."""
    inputs = with_neighbours(features, counts)
    centre, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    inputs = (inputs - centre) / scale
    line_labels = np.repeat(labels, counts)
    pairs = np.diag([(counts - 1)[labels == k].sum() for k in (0, 1)])
    model = np.zeros(inputs.shape[1] + 4)
    mean, spread = np.zeros_like(model), np.zeros_like(model)
    for k in range(1, rounds + 1):
        good, expected = marginals(inputs @ model[:-4], model[-4:].reshape(2, 2), counts)
        slope = np.concatenate((inputs.T @ (line_labels - good), (pairs - expected).ravel())) / len(inputs)
        slope -= penalty * model
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        model += 0.1 * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return Chain(centre, scale, model[:-4], model[-4:].reshape(2, 2))


def line_scores(texts: Sequence[str | None], chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each line of the texts is good, the lines' sizes and number per text."""
    features, sizes, counts = line_features(texts)
    inputs = (with_neighbours(features, counts) - chain.centre) / chain.scale
    return marginals(inputs @ chain.weights, chain.follows, counts)[0], sizes, counts


def train_chain(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality",
                id_col: str = "doc_id", most_docs: int = 10_000, most_lines: int = 200) -> Chain | None:
    """Fit the model to documents with a label of 0 or 1; without both labels there is none.

    At most ``most_docs`` labels are used, those whose ids have the lowest hashes, and of each document at
    most ``most_lines`` lines in a row from a place that varies with its size.
    """
    def measure(batches):
        for batch in batches:
            features, _, counts = line_features(batch.column(0).to_pylist())
            rows, start = [], 0
            for n in counts.tolist():
                skip = n * 7919 % (n - most_lines + 1) if n > most_lines else 0
                rows.append(features[start + skip:start + min(skip + most_lines, n)].tobytes())
                start += n
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], ["label", "lines"])

    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(id_col, F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(most_docs))
    # The labels used are few by their limit, so the texts stay where they are.
    sample = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
              .select("text", "label"))
    found = map_batches(sample, measure, "label int, lines binary").toArrow()
    labels = found["label"].to_numpy()
    if len(set(labels.tolist())) < 2:
        return None
    lines = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in found["lines"].to_pylist()]
    return fit_chain(np.concatenate(lines), np.array([len(x) for x in lines]), labels)


def score_documents(docs: DataFrame, chain: Chain | None, text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """Quality of every document from 0 to 1: ``(id_col, score, n_lines, n_good)``, one row per input row.

    The score weighs each line's probability of being good by its size; ``n_good`` counts lines more likely
    good than bad. A NULL or empty text is one empty line. Without a model every score is 0.5.
    """
    def score(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            if chain is None:
                good, sizes, counts = np.full(len(texts), 0.5), np.ones(len(texts)), np.ones(len(texts), np.int64)
            else:
                good, sizes, counts = line_scores(texts, chain)
            text = np.repeat(np.arange(len(texts)), counts)
            whole = np.bincount(text, sizes * good, len(texts)) / np.bincount(text, sizes, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.clip(whole, 0, 1)), pa.array(counts),
                 pa.array(np.bincount(text[good > 0.5], minlength=len(texts)))],
                [id_col, "score", "n_lines", "n_good"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), score,
                       f"`{id_col}` {kind}, score double, n_lines long, n_good long")
