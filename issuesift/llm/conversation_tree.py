"""A tree of the openings that conversations share.

Every distinct sequence of first turns is a node; the conversations that begin with it
are its members.  Conversations are cut into blocks of a few turns and each block is
hashed.  Conversations with the same blocks so far are grouped by their next block first.
Where all of a group go on with one block, its turns are nodes as they are.  Only where
siblings diverge are the blocks opened and compared turn by turn.

Totals over a subtree need no walk along the tree.  A node is named after its smallest
member, so the nodes named after one conversation form the lower end of its path.  What
the nodes of such an end add up to is known per conversation, and a subtree's total is the
sum over its members, less the part of its own conversation's end that lies above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuesift.llm.expressions import stored
from issuesift.llm.running import running_totals

BLOCK_TURNS = 4
#: Paths are sums of two block hashes each, wide enough never to overflow.
WIDE = "decimal(38,0)"


def path_of(turns: Column) -> Column:
    """Two hashes of some turns with their positions; the sums over all blocks name a path."""
    return F.struct(F.xxhash64(turns).cast(WIDE).alias("one"), F.xxhash64(F.lit(1), turns).cast(WIDE).alias("two"))


def joined(path: Column, more: Column) -> Column:
    return F.struct(*((path[p] + more[p]).cast(WIDE).alias(p) for p in ("one", "two")))


def turn_numbers(turns: DataFrame) -> DataFrame:
    """`conv_id`, `position` from 1 on, two hashes of role and text, and the text's `size` in bytes.

    Turns come in the order of `turn`, null first; those with equal numbers are ordered by
    their hashes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    coded = turns.filter("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit(1), role, text).alias("two"),
        F.octet_length(text).cast("long").alias("size"),
        F.lit(1).cast("long").alias("position"),
    )
    return running_totals(coded, "conv_id", ["turn", "one", "two"], ["position"]).drop("turn")


def block_paths(turns: DataFrame, block_turns: int) -> DataFrame:
    """`conv_id`, `block`, its `turns`, and the paths `above` it and `below` it, for all blocks of all conversations."""
    block = F.floor((F.col("position") - 1) / block_turns).alias("block")
    held = F.array_sort(F.collect_list(F.struct("position", "one", "two", "size"))).alias("turns")
    blocks = turn_numbers(turns).groupBy("conv_id", block).agg(held)
    own = blocks.select("*", path_of(F.col("turns")).alias("own")).select("*", "own.one", "own.two")
    summed = running_totals(own, "conv_id", ["block"], ["one", "two"])
    below = F.struct(*(F.col(p).cast(WIDE).alias(p) for p in ("one", "two")))
    above = F.struct(*((F.col(p) - F.col(f"own.{p}")).cast(WIDE).alias(p) for p in ("one", "two")))
    return stored(summed.select("conv_id", "block", "turns", above.alias("above"), below.alias("below")))


def gather(blocks: DataFrame, members: DataFrame, merge: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Every node with its members' values merged: `path`, `parent`, `depth`, `size` and the columns of `merge`.

    `members` has the values of each conversation.  The top node has no parent.
    """
    merged = [f(c).alias(c) for c, f in merge.items()]
    branches = blocks.join(members, "conv_id").groupBy("above", "turns").agg(*merged)
    siblings = branches.groupBy("above").agg(F.count(F.lit(1)).alias("siblings"))
    branches = stored(branches.join(siblings, "above"))

    def opened(rows: DataFrame) -> DataFrame:
        upto = lambda i: F.when(i > 0, joined(F.col("above"), path_of(F.slice("turns", 1, i)))).otherwise(F.col("above"))
        each = rows.select("*", F.posexplode("turns").alias("at", "turn"))
        at = F.col("at")
        return each.select(
            upto(at + 1).alias("path"), upto(at).alias("parent"), F.col("turn.position").alias("depth"), F.col("turn.size").alias("size"), *merge
        )

    together = opened(branches.filter("siblings = 1"))
    diverging = opened(branches.filter("siblings > 1")).groupBy("path", "parent", "depth", "size").agg(*merged)
    nothing = F.lit(0).cast(WIDE)
    path = F.struct(nothing.alias("one"), nothing.alias("two"))
    top = members.agg(*merged).select(
        path.alias("path"), F.lit(None).cast(together.schema["path"].dataType).alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), *merge
    )
    return top.unionByName(together).unionByName(diverging)


def end_digests(ends: DataFrame) -> DataFrame:
    """`path` and `ends_sha256` of the ids (`conv_id`) there, in ascending order and joined by commas.

    A digest has to read its ids in order.  Ranges of ids are joined to pieces first, so
    that the last step reads few rows however many conversations end at a node.
    """
    placed = ends.repartitionByRange("path", "conv_id").withColumn("range", F.spark_partition_id())
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = placed.groupBy("path", "range").agg(ids.alias("ids"))
    named = pieces.select("path.*", "range", "ids").repartition("one", "two").sortWithinPartitions("one", "two", "range")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, hashlib.sha256()
        for part in parts:
            out = []
            for one, two, ids in zip(*(part.column(c).to_pylist() for c in ("one", "two", "ids"))):
                if (one, two) == path:
                    state.update(b",")
                else:
                    if path:
                        out.append((*path, state.hexdigest()))
                    path, state = (one, two), hashlib.sha256()
                state.update(ids.encode())
            yield record(out)
        yield record([(*path, state.hexdigest())] if path else [])

    def record(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 3
        kinds = (pa.decimal128(38, 0), pa.decimal128(38, 0), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["one", "two", "ends_sha256"])

    found = named.mapInArrow(batches, f"one {WIDE}, two {WIDE}, ends_sha256 string")
    return found.select(F.struct("one", "two").alias("path"), "ends_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the tree over `turns` (`conv_id`, `turn`, `role`, `text`).

    * `conv_id`, `depth`: the smallest member, and how many turns its members share
    * `parent_conv_id`: the `conv_id` of the node one turn shorter
    * `n_convs`, `n_children`, `n_leaves`: members, nodes one turn longer, childless nodes in the subtree
    * `saved_tokens`: bytes of text that need not be processed again if each node of the subtree is processed once
    * `ends_sha256`: a digest of the ids of the members that end here

    `conversations` (`conv_id`) names all conversations, also those without turns, which
    end at the top.  Null roles and texts count as empty, repeated turns follow each
    other, and turns without a `conv_id` belong to no conversation.  Without
    conversations there is no node.
    """
    blocks = block_paths(turns, block_turns)
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select("conv_id"))
    ids = stored(ids.distinct())

    ones = ids.select("conv_id", F.col("conv_id").alias("first"), F.lit(1).cast("long").alias("n_convs"))
    nodes = gather(blocks, ones, {"first": F.min, "n_convs": F.sum}).filter("n_convs > 0")
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")))
    children = nodes.groupBy(F.col("parent").alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "path", "left").fillna(0, ["n_children"]))

    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")
    own = nodes.groupBy(F.col("first").alias("conv_id")).agg(F.sum("saved").alias("all_saved"), F.sum(leaf).alias("n_leaves"))
    totals = gather(blocks, own, {"all_saved": F.sum, "n_leaves": F.sum}).select("path", "all_saved", "n_leaves")
    upto = nodes.select("first", "depth", "path", F.col("saved").alias("own"), "saved")
    upto = running_totals(upto, "first", ["depth"], ["saved"]).select("path", (F.col("saved") - F.col("own")).alias("above_saved"))

    last = blocks.groupBy("conv_id").agg(F.max_by("below", "block").alias("path"))
    nothing = F.lit(0).cast(WIDE)
    ends = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("path", F.struct(nothing.alias("one"), nothing.alias("two"))).alias("path"))
    parents = nodes.select(F.col("path").alias("parent"), F.col("first").alias("parent_conv_id"))
    return (
        nodes.join(totals, "path")
        .join(upto, "path")
        .join(end_digests(ends), "path", "left")
        .join(parents, "parent", "left")
        .select(
            F.col("first").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("all_saved") - F.col("above_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
