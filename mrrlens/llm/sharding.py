"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many places on a ring, and a row belongs to the first place
clockwise from its key's hash. A shard takes rows up to its bound; the rest
continue clockwise to the next shard with room. The ring is divided into cells:
only the number of rows per cell reaches the driver, which settles how many rows
of each cell go where, and the rows then find their shard by rank in their cell.
"""

from __future__ import annotations

import math

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 15
CELLS = 1 << CELL_BITS


def ring_places(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Places of all virtual nodes as (cell, shard), clockwise; a shard's do not depend on the others."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{i}") >> (64 - CELL_BITS), shard)
                  for shard in range(shards) for i in range(virtual_nodes))


def bounds(total: int, shards: int, load_factor: float) -> list[int]:
    """Most rows per shard; a factor of 1 gives numbers at most one apart that add up to all rows."""
    if load_factor <= 1:
        return [total // shards + (s < total % shards) for s in range(shards)]
    return [math.ceil(load_factor * total / shards)] * shards


def settle(counts: dict[int, int], shards: int, virtual_nodes: int,
           load_factor: float) -> list[tuple[int, int, int, int, int]]:
    """Where each cell's rows go: (cell, first rank, rank after the last, shard, first slot)."""
    places = ring_places(shards, virtual_nodes)
    room = bounds(sum(counts.values()), shards, load_factor)
    load = [0] * shards
    onward = list(range(1, len(places) + 1))
    out, waiting, place = [], [], 0

    def take(cell: int, rank: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - load[shard])
        if taken:
            out.append((cell, rank, rank + taken, shard, load[shard]))
            load[shard] += taken
        return taken

    for cell in sorted(counts):
        while place < len(places) and places[place][0] < cell:
            place += 1
        home = place % len(places)
        taken = take(cell, 0, counts[cell], places[home][1])
        if taken < counts[cell]:
            waiting.append((cell, taken, counts[cell] - taken, home))

    def next_open(at: int) -> int:
        """First place from ``at`` on whose shard has room; full stretches are skipped later."""
        passed = []
        while room[places[at % len(places)][1]] == load[places[at % len(places)][1]]:
            passed.append(at % len(places))
            at = onward[at % len(places)]
        for p in passed:
            onward[p] = at % len(places)
        return at % len(places)

    for cell, rank, count, at in waiting:
        while count:
            at = next_open(at)
            taken = take(cell, rank, count, places[at][1])
            rank, count = rank + taken, count - taken
    return out


def shard_rows(rows: DataFrame, shards: int, key_col: str, virtual_nodes: int = 100,
               load_factor: float = 1.0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless number in its shard.

    With a ``load_factor`` of 1 the shards' row counts differ by one at most; a
    larger one leaves more rows where the ring puts them, so fewer move when
    the number of shards changes. Repeated keys are separate rows, and a NULL key
    is a key like any other. No rows give no rows.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(F.coalesce(F.col(key_col).cast("string"), F.lit("")))
    cell = F.shiftrightunsigned(key_hash, 64 - CELL_BITS).cast("int")
    counts = {r.cell: r["count"] for r in
              rows.select(cell.alias("cell")).groupBy("cell").count().collect()}
    plan = spark.createDataFrame(settle(counts, shards, virtual_nodes, load_factor),
                                 "_cell int, _from long, _to long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy("_hash", *(
        c for c in rows.columns if rows.schema[c].dataType.typeName() not in ("map", "variant")))
    ranked = (rows.withColumns({"_cell": cell, "_hash": key_hash})
              .withColumn("_rank", F.row_number().over(order).cast("long") - 1))
    # One row per cell and stretch: the number of cells and shards bounds the plan.
    return (ranked.join(F.broadcast(plan), "_cell")
            .filter((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
            .drop("_cell", "_hash", "_rank", "_from", "_to", "_slot"))
