from collections import Counter

from pyspark.sql import functions as F

from mrrlens.llm.sharding import shard_rows


def shards_of(rows, shards, **options):
    return {r.doc_id: r.shard for r in shard_rows(rows, shards, "doc_id", **options).collect()}


def test_rows_are_even_and_slots_gapless(spark):
    rows = spark.range(10_007).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard_note"))
    found = shard_rows(rows, 40, "doc_id").collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == 10_007 and len(sizes) == 40
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))


def test_looser_bound_moves_fewer_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    moved = {}
    for factor in (1.0, 1.25):
        before, after = (shards_of(rows, n, load_factor=factor) for n in (20, 21))
        moved[factor] = sum(before[k] != after[k] for k in before)
        assert max(Counter(after.values()).values()) <= factor * 20_000 / 21 + 1
    assert moved[1.25] < 0.25 * 20_000
    assert moved[1.25] < moved[1.0]


def test_repeated_null_and_missing_rows(spark):
    rows = spark.createDataFrame([(1, "a")] * 50 + [(None, "b")] * 7, "doc_id long, text string")
    found = shard_rows(rows, 5, "doc_id").collect()
    assert sorted(Counter(r.shard for r in found).values()) == [11, 11, 11, 12, 12]
    assert shard_rows(rows.limit(0), 5, "doc_id").collect() == []
    assert len(shard_rows(rows.limit(2), 5, "doc_id").collect()) == 2
