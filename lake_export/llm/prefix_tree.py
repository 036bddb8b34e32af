"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Each different sequence of first turns is a node, named by a hash of 128 bits. Totals of subtrees come
from an Euler tour, which enters and leaves every node once: the arcs of the tour form a linked
list, the list is ranked in distributed rounds, and a subtree's total is the running total
where the tour leaves its node less the one where it enters. No step follows the depth of
the trie, and no node, turn or conversation that many rows share is handled by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lake_export.llm.ordered import in_order, list_places, running_totals
from lake_export.session import ensure_shipped

#: Ids that are joined to one piece of text before hashing.
JOINED = 4096


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, chars) for each turn: the name of the node its conversation
    reaches with it, that of the node before, and the code points of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("chars"),
        F.sha2(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"), 256).alias("said"))
    placed = running_totals(in_order(short, "conv_id", "turn", "said"), ["conv_id"], {"depth": F.lit(1)})
    own = {name: F.xxhash64(F.lit(seed), "depth", "said") for name, seed in (("a", 1), ("b", 2))}
    named = running_totals(placed, ["conv_id"], own, xor=True)
    return named.select("conv_id", "depth", "a", "b", *(F.col(name).bitwiseXOR(own[name]).alias(f"up_{name}") for name in own), "chars")


def hash_ids(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the conv_ids of each (a, b), ascending and joined by commas.

    Tasks join ids to pieces of text, over any number of tasks for one group; one task then
    streams a group's pieces through the hash.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, JOINED) for b in batches for i in range(0, len(b), JOINED)):
            found = pa.Table.from_batches([batch]).group_by(["a", "b"], use_threads=False).aggregate([("conv_id", "list")])
            ids = found["conv_id_list"].to_pylist()
            yield pa.RecordBatch.from_arrays([found["a"].combine_chunks(), found["b"].combine_chunks(), pa.array([x[0] for x in ids]), pa.array([",".join(map(str, x)) for x in ids])],
                                             ["a", "b", "first", "ids"])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, digest = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([here[0]]), pa.array([here[1]]), pa.array([digest.hexdigest()])], ["a", "b", "ends_sha256"])
        for batch in batches:
            for a, b, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if (a, b) == here:
                    digest.update(b",")
                else:
                    if here:
                        yield row()
                    here, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
        if here:
            yield row()

    joined = in_order(ends, "a", "b", "conv_id").mapInArrow(pieces, "a long, b long, first long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digests, "a long, b long, ends_sha256 string")


def tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes' families (node, parent, parent_conv_id) and the tour's arcs (id, before).

    The tour enters node v by arc 2 v and leaves it by arc 2 v + 1; children follow by conv_id.
    Each node has a row of slots: its children's places and one more for the way out.
    """
    child = F.lit(0).cast("long")
    together = nodes.select("a", "b", child.alias("child"), "conv_id", "node").union(
        nodes.where("up_a is not null").select("up_a", "up_b", child + 1, "conv_id", "node"))
    # A parent stands before its children, so the total of the parents' numbers is the parent's number.
    family = running_totals(in_order(together, "a", "b", "child", "conv_id"), ["a", "b"], {
        "place": F.col("child"), "parent": F.when(F.col("child") == 0, F.col("node")).otherwise(0),
        "parent_conv_id": F.when(F.col("child") == 0, F.col("conv_id")).otherwise(0)}).where("child = 1")
    family = family.select("node", "parent", "parent_conv_id", "place").checkpoint()
    none = F.lit(None).cast("long")
    slots = (family.select("parent", "place", F.col("node").alias("enters"), none.alias("after"))
             .union(family.select("parent", F.col("place") + 1, none, "node"))
             .union(nodes.select("node", F.lit(1).cast("long"), none, none)))
    slots = slots.groupBy("parent", "place").agg(F.max("enters").alias("enters"), F.max("after").alias("after"))
    arcs = slots.select(F.coalesce(F.col("enters") * 2, F.col("parent") * 2 + 1).alias("id"), F.coalesce(F.col("after") * 2 + 1, F.col("parent") * 2).alias("before"))
    return family, arcs.union(nodes.where("up_a is null").select(F.col("node") * 2, none))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns (role, text) in `turns` (conv_id, turn, role,
    text), and one for the root, the empty sequence.

    conv_id is the smallest conversation that starts with the sequence and depth its number of
    turns; together they name the node. Then: parent_conv_id (null for the root), n_convs that start
    with it, n_children, n_leaves (nodes without children in its subtree, which includes itself), saved_tokens
    (over the subtree, code points of each node's last text times the conversations beyond the
    first that need not repeat it), and ends_sha256, the SHA-256 of the conv_ids that end here.

    Turns are ordered by `turn`, null first; turns with equal numbers by a hash of what they say. A
    null role or text counts as empty, repeated rows are turns of their own, and rows without a conv_id are
    left out. `conversations` (conv_id) adds conversations without turns. Without any, there are no rows.
    """
    ensure_shipped(turns.sparkSession)
    steps = prefixes(turns).checkpoint()
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    ids = (ids if conversations is None else ids.union(conversations.select(F.col("conv_id").cast("long")))).where("conv_id is not null").distinct()
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    steps = steps.union(ids.select("conv_id", zero, zero, zero, none, none, zero))
    nodes = steps.groupBy("a", "b").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
        F.count("*").alias("n_convs"), F.max("chars").alias("chars")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ended = hash_ids(last.select("last.a", "last.b", "conv_id"))

    family, arcs = tour(nodes)
    children = family.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own = nodes.join(children, "node", "left").select(
        "node", F.coalesce("n_children", zero).alias("n_children"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")).checkpoint()
    places = list_places(arcs).select(F.expr("id div 2").alias("node"), (F.col("id") % 2).alias("leaves"), "place")
    stops = in_order(places.join(own, "node"), "place")
    entered = F.col("leaves") == 0
    totals = running_totals(stops, [], {"n_leaves": F.when(entered & (F.col("n_children") == 0), 1).otherwise(0), "saved_tokens": F.when(entered, F.col("saved")).otherwise(0)})
    # The total on entering has the node's own value already, which belongs to its subtree.
    subtrees = totals.groupBy("node", "n_children", "saved").agg(*((F.max(c) - F.min(c)).alias(c) for c in ("n_leaves", "saved_tokens"))).select(
        "node", "n_children", (F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"))
    return (nodes.join(subtrees, "node").join(family.select("node", "parent_conv_id"), "node", "left").join(ended, ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
