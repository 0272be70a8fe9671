"""Near-duplicate groups: SimHash fingerprints linked by a binary-trie self-join.

Two fingerprints link if they differ in few bits. The join walks pairs of trie
nodes together, adds up the bits in which their paths differ, and drops a pair
as soon as it exceeds the allowed distance.

To spread the walk over tasks, the trie is built in several layouts, each with
another block of bits at the top. With d allowed differences and d+1 blocks, two
linked fingerprints agree in at least one block, so in that layout the upper
levels only hold pairs of a node with itself: each such node is a subtrie that
a task can join on its own. Subtries above a size are split once more by the same
rule on their remaining bits. A task returns a spanning forest of its links, not
all pairs, and the forests are merged by finding connected components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches
from mrrlens.llm.arrow_maps import text_slices, texts_of
from mrrlens.llm.components import connected_components
from mrrlens.session import new_run_dir

BITS = 64
SEED = 42
# Fingerprints that one task joins in a single subtrie before it is split further.
SUBTRIE_SIZE = 2_000_000
# Node pairs expanded at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 500_000


def fingerprints_of(texts: list[str], shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text over its word shingles, repeats included.

    Words are separated by ASCII white space, A to Z lower-cased. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    hashes, sizes = [], np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = text.encode("utf-8", "replace").lower().split()
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
        else:
            shingles = [b" ".join(words)] if words else []
        found = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
        hashes.append(found)
        sizes[i] = len(found)
    flat = np.concatenate([*hashes, np.zeros(1, np.uint64)])
    # Bits are summed in the eight bytes of a word at once, over at most 255 hashes each.
    runs = -(-sizes // 255)
    owner = np.repeat(np.arange(len(texts)), runs)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = (np.cumsum(sizes) - sizes)[owner] + 255 * within
    out = np.zeros(len(texts), dtype=np.uint64)
    if not len(starts):
        return out
    full = np.flatnonzero(sizes)
    first = np.searchsorted(owner, full)
    for j in range(8):
        lanes = (flat >> np.uint64(j)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        most = 2 * np.add.reduceat(counts, first, axis=0) > sizes[full, None]
        for b in range(8):
            out[full] |= most[:, b].astype(np.uint64) << np.uint64(8 * b + j)
    return out


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint long)`` for every row; NULL texts have fingerprint 0."""
    def compute(batches):
        for batch in batches:
            found = [fingerprints_of(part, shingle_words)
                     for part in text_slices(texts_of(batch.column(1)))]
            flat = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(flat)], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), compute, f"id {kind}, fingerprint long")


def trie_links(values: np.ndarray, depth: int, max_bits: int):
    """Pairs of positions in ``values`` (sorted, distinct) that differ in at most ``max_bits`` bits.

    Only pairs whose first ``depth`` bits agree are looked for. A trie node is a
    range of ``values``; node pairs come off a stack in blocks of one level.
    """
    top = values >> np.uint64(BITS - depth)
    low = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if len(values) else np.empty(0, np.int64)
    high = np.r_[low[1:], len(values)]
    more = high - low > 1
    low, high = low[more], high[more]
    stack = [(depth, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [(depth, pairs[:, i:i + PAIRS_AT_ONCE])
                      for i in range(0, pairs.shape[1], PAIRS_AT_ONCE)]
            continue
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            i, j = a[leaves], b[leaves]
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            yield i[near], j[near]
            pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        a, a_end, b, b_end, differ = pairs
        bit = np.uint64(BITS - 1 - depth)
        ones = np.uint64(1) << bit
        a_mid = np.clip(np.searchsorted(values, values[a] >> bit >> np.uint64(1) << np.uint64(1)
                                        << bit | ones), a, a_end)
        b_mid = np.clip(np.searchsorted(values, values[b] >> bit >> np.uint64(1) << np.uint64(1)
                                        << bit | ones), b, b_end)
        other = a != b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, other]], axis=1)
        a, a_end, b, b_end, differ = children
        keep = (a_end > a) & (b_end > b) & (differ <= max_bits) & ((a != b) | (a_end - a > 1))
        if keep.any():
            stack.append((depth + 1, children[:, keep]))


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of a forest after linking a[i] with b[i]: the smallest position of each tree."""
    while True:
        left, right = roots[a], roots[b]
        apart = left != right
        if not apart.any():
            return roots
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def rotated(value, width: int, by: int):
    """``value`` with its lowest ``width`` bits rotated left by ``by``; higher bits stay."""
    if by == 0:
        return value
    mask = (1 << width) - 1
    low = value.bitwiseAND(F.lit(mask if width < BITS else -1).cast("long"))
    turned = F.shiftleft(low, by).bitwiseOR(F.shiftrightunsigned(low, width - by))
    if width == BITS:
        return turned
    keep = F.shiftleft(F.shiftrightunsigned(value, width), width)
    return keep.bitwiseOR(turned.bitwiseAND(F.lit(mask).cast("long")))


def layouts(found: DataFrame, max_bits: int, subtrie_size: int) -> tuple[DataFrame, dict[int, int]]:
    """Every fingerprint in each layout: ``(layout, top, value, fingerprint)``; shared bits by layout."""
    blocks = max_bits + 1
    width = BITS // blocks
    rest = BITS - width
    inner = rest // blocks
    depths = {r * (blocks + 1): width for r in range(blocks)}
    value = F.col("fingerprint")
    rows = found.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(r * (blocks + 1)).alias("layout"),
                 rotated(value, BITS, r * width).alias("value"))
        for r in range(blocks)))).alias("x")).select(
            "fingerprint", "x.layout", "x.value",
            F.shiftrightunsigned("x.value", BITS - width).alias("top"))
    large = rows.groupBy("layout", "top").count().filter(F.col("count") > subtrie_size)
    if large.isEmpty():
        return rows, depths
    depths |= {r * (blocks + 1) + s + 1: width + inner
               for r in range(blocks) for s in range(blocks)}
    marked = rows.join(large, ["layout", "top"], "left")
    small = marked.filter(F.col("count").isNull()).select("fingerprint", "layout", "value", "top")
    split = marked.filter(F.col("count").isNotNull()).select("fingerprint", F.explode(F.array(*(
        F.struct((F.col("layout") + s + 1).alias("layout"),
                 rotated(F.col("value"), rest, s * inner).alias("value"))
        for s in range(blocks)))).alias("x")).select(
            "fingerprint", "x.layout", "x.value",
            F.shiftrightunsigned("x.value", BITS - width - inner).alias("top"))
    return small.unionByName(split), depths


def near_links(found: DataFrame, max_bits: int, subtrie_size: int = SUBTRIE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits."""
    rows, depths = layouts(found, max_bits, subtrie_size)

    def join(batches):
        parts = [(np.asarray(b.column(0)), np.asarray(b.column(1)), np.asarray(b.column(2)))
                 for b in batches]
        if not parts:
            return
        layout, value, fingerprint = (np.concatenate(x) for x in zip(*parts, strict=True))
        for kind in np.unique(layout):
            mine = layout == kind
            values, first = np.unique(value[mine].view(np.uint64), return_index=True)
            roots = np.arange(len(values))
            for i, j in trie_links(values, depths[int(kind)], max_bits):
                roots = join_roots(roots, i, j)
            names = fingerprint[mine][first]
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[linked]), pa.array(names[roots[linked]])], ["a", "b"])

    return map_batches(rows.repartition("layout", "top").select("layout", "value", "fingerprint"),
                       join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``(id_col, fingerprint, component_id)`` with one row per input row:
    the fingerprint as 16 hexadecimal digits and the smallest id of the group.
    NULL and empty texts share fingerprint 0 and group like any other.
    """
    spark = docs.sparkSession
    stored = f"{new_run_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(stored)
    found = spark.read.parquet(stored)
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    named = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    members = named.join(smallest, "component").select("fingerprint", "component_id")
    return (found.join(members, "fingerprint")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
