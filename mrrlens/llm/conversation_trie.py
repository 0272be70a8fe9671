"""Prefix trie of conversations: every beginning that conversations share, with its totals.

A turn is an id for its role and text. The ids of eight turns in a row stand in columns,
so one ROLLUP over them aggregates every beginning of those eight turns at once. Longer
conversations go on in further rows of eight columns, grouped by the node at which the
row before ended.

Totals over a subtree need no walk through the trie. Each node belongs to its smallest
member, so a conversation owns the nodes from some depth to its end. Summed over a node's
members, the text before each one's own nodes gives what all nodes below share, and
counting the members that own a childless node gives the leaves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrlens.session import new_run_dir

COLUMNS = 8
# Turn numbers that are put in order together; longer conversations are ordered in several tasks.
STRETCH = 10_000


class Trie(NamedTuple):
    """``nodes``: one row per node. ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_ids(turns: DataFrame) -> DataFrame:
    """Two hashes of a turn's role and text, and its text's bytes; NULL is empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.withColumns({"id_a": F.xxhash64(role, text), "id_b": F.xxhash64(F.lit(1), role, text),
                              "bytes": F.octet_length(text).cast("long")})


def with_places(turns: DataFrame) -> DataFrame:
    """Add ``place``, the gapless number of every turn in its conversation from 0, and the turn's id.

    Turns are ordered by ``turn``, NULL first; equal numbers by their ids. Each stretch of turn numbers
    is ordered by itself and moved by the number of turns before it. Rows without a conv_id are left out.
    """
    rows = turn_ids(turns.filter(F.col("conv_id").isNotNull())).withColumn(
        "stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("count"))
               .select("conv_id", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "id_a", "id_b")
    return (rows.join(offsets, ["conv_id", "stretch"])
            .withColumn("place", F.col("offset") + F.row_number().over(order) - 1)
            .drop("stretch", "offset"))


def turn_columns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and eight turns, with the turns in columns ``t0`` to ``t7``.

    ``node_a``, ``node_b`` and ``before`` are the key and text bytes of all turns before the row. ``end_a``,
    ``end_b``, ``total`` and ``length`` describe the whole conversation.
    """
    # A node's key joins the ids of all turns up to it, each tied to its place.
    placed = with_places(turns.select("conv_id", "turn", "role", "text")).select(
        "conv_id", "place", F.xxhash64("id_a", "place").alias("a"), F.xxhash64("place", "id_b").alias("b"), "bytes")
    at = F.pmod("place", F.lit(COLUMNS))
    rows = (placed.groupBy("conv_id", F.floor(F.col("place") / COLUMNS).alias("row")).agg(
        *(F.max(F.when(at == i, F.col(c))).alias(f"{c}{i}") for i in range(COLUMNS) for c in ("a", "b", "bytes")),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("bytes").alias("bytes"),
        F.count("*").alias("count")))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    rows = rows.select(
        "conv_id", "row",
        F.coalesce(F.bit_xor("a").over(before), none).alias("node_a"),
        F.coalesce(F.bit_xor("b").over(before), none).alias("node_b"),
        F.coalesce(F.sum("bytes").over(before), none).alias("before"),
        F.bit_xor("a").over(whole).alias("end_a"), F.bit_xor("b").over(whole).alias("end_b"),
        F.sum("bytes").over(whole).alias("total"), F.sum("count").over(whole).alias("length"),
        *(F.when(F.col(f"a{i}").isNotNull(), F.struct(
            F.col(f"a{i}").alias("a"), F.col(f"b{i}").alias("b"), F.col(f"bytes{i}").alias("bytes")))
          .alias(f"t{i}") for i in range(COLUMNS)))
    if conversations is None:
        return rows
    turnless = (conversations.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct()
                .join(rows.select("conv_id"), "conv_id", "left_anti"))
    return rows.unionByName(turnless.select("conv_id", *(
        F.lit(None if f.name.startswith("t") and f.name != "total" else 0).cast(f.dataType).alias(f.name)
        for f in rows.schema.fields if f.name != "conv_id")))


def rolled_up(rows: DataFrame, *totals: Column) -> DataFrame:
    """All nodes with totals over the conversations that begin with them.

    ``a``, ``b`` are the node's key, ``up_a``, ``up_b`` its parent's, and ``before`` the bytes of the turns before
    its last one.
    """
    turns = ", ".join(f"t{i}" for i in range(COLUMNS))
    select = ", ".join(f"{total} AS {name}" for name, total in totals)
    nodes = rows.sparkSession.sql(
        f"SELECT row, node_a, node_b, before, {turns}, {COLUMNS} - bit_count(grouping_id()) AS level, {select} "
        f"FROM {{rows}} GROUP BY row, node_a, node_b, before, ROLLUP ({turns})", rows=rows)
    last = F.expr(f"try_element_at(array({turns}), cast(nullif(level, 0) as int))")

    def joined(part: str) -> Column:
        out = F.col(f"node_{part}")
        for i in range(COLUMNS):
            out = out.bitwiseXOR(F.coalesce(F.col(f"t{i}.{part}"), F.lit(0)))
        return out

    # Conversations that end within the columns have no node for the empty ones, and the node
    # before a later row's columns was counted with the row before.
    return (nodes.withColumn("last", last)
            .filter(F.col("last").isNotNull() | ((F.col("level") == 0) & (F.col("row") == 0)))
            .select((F.col("row") * COLUMNS + F.col("level")).alias("depth"),
                    joined("a").alias("a"), joined("b").alias("b"),
                    joined("a").bitwiseXOR(F.col("last.a")).alias("up_a"),
                    joined("b").bitwiseXOR(F.col("last.b")).alias("up_b"),
                    (F.col("before") + sum(F.coalesce(F.col(f"t{i}.bytes"), F.lit(0)) for i in range(COLUMNS))
                     - F.coalesce("last.bytes", F.lit(0))).alias("before"),
                    *(name for name, _ in totals)))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for a distinct sequence of turns, compared by role and text; its members are the
    conversations that begin with it. ``nodes`` has ``node`` and ``parent`` (keys), ``depth``, ``conv_id`` and
    ``parent_conv_id`` (their smallest members), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``: the
    text of the node's and its descendants' last turns that members after the first repeat. ``ends`` has
    ``(conv_id, node)``. The root has no turns; it is missing only if there are no conversations.
    Conversations without turns count if ``conversations`` lists their conv_id. Repeated rows are
    repeated turns; rows without a conv_id are left out.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversation_trie")
    turn_columns(turns, conversations).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rolled_up(rows, ("conv_id", "min(conv_id)"), ("longest", "max(length)")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # What each conversation owns: from which depth, the text before it, and whether a leaf ends it.
    owned = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("from"), F.max("depth").alias("to"), F.min("before").alias("unowned"),
        F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))
    heads = (nodes.join(owned.select("conv_id", "from"), "conv_id")
             .filter((F.col("depth") == F.col("from")) & (F.col("depth") > 0)).select("conv_id", "up_a", "up_b"))
    above = heads.join(nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                                    F.col("conv_id").alias("above")), ["up_a", "up_b"]).select("conv_id", "above")
    branches = heads.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("branches"))

    members = rows.join(owned.select("conv_id", "unowned", "leaf"), "conv_id", "left").withColumns({
        "unowned": F.coalesce("unowned", "total"), "leaf": F.coalesce("leaf", F.lit(0))})
    totals = rolled_up(members, ("n_convs", "count(*)"), ("conv_id", "min(conv_id)"), ("n_leaves", "sum(leaf)"),
                       ("unowned_sum", "sum(unowned)"))
    found = (totals.join(owned.select("conv_id", "from", "to", "unowned").join(above, "conv_id", "left"), "conv_id")
             .join(branches, ["a", "b"], "left"))
    is_root = F.col("depth") == 0
    return Trie(
        found.select(
            F.struct("a", "b").alias("node"),
            F.when(~is_root, F.struct(F.col("up_a").alias("a"), F.col("up_b").alias("b"))).alias("parent"),
            F.col("depth").cast("long").alias("depth"), "conv_id",
            F.when(is_root, None).when(F.col("depth") == F.col("from"), F.col("above"))
            .otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs",
            (F.coalesce("branches", F.lit(0)) + (F.col("to") > F.col("depth")).cast("long")).alias("n_children"),
            "n_leaves",
            (F.col("unowned_sum") - F.col("unowned") - (F.col("n_convs") - 1) * F.col("before"))
            .alias("saved_bytes")),
        rows.filter("row = 0").select("conv_id", F.struct(F.col("end_a").alias("a"), F.col("end_b").alias("b"))
                                      .alias("node")))
