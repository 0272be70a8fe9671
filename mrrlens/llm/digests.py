"""Digests over groups of any size."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches

ID_BITS = 10


def id_list_digests(rows: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """SHA-256 of each group's ids in ascending order, comma-joined: ``(group_col, sha256)``.

    The whole-number ids must be distinct within a group. Neighbouring ids are joined into pieces
    first, and the pieces of a group then pass through its hash one after the other, so no group is
    held in memory.
    """
    kind = rows.schema[group_col].dataType.simpleString()
    ids = F.transform(F.array_sort(F.collect_list(id_col)), lambda x: x.cast("string"))
    pieces = (rows.groupBy(group_col, F.shiftright(id_col, ID_BITS).alias("piece"))
              .agg(F.array_join(ids, ",").alias("ids"))
              .repartition(group_col).sortWithinPartitions(group_col, "piece")
              .select(group_col, "ids"))

    def digest(batches):
        group, running = None, None
        for batch in batches:
            groups, found = batch.column(0), []
            for i, (key, part) in enumerate(zip(groups.to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if running is None or key != group[0]:
                    if running is not None:
                        found.append((group[1], running.hexdigest()))
                    group, running = (key, groups.slice(i, 1)), hashlib.sha256(part.encode())
                else:
                    running.update(b"," + part.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([g for g, _ in found]),
                                                  pa.array([d for _, d in found])], [group_col, "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([group[1], pa.array([running.hexdigest()])], [group_col, "sha256"])

    return map_batches(pieces, digest, f"`{group_col}` {kind}, sha256 string")
