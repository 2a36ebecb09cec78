"""The tree of shared conversation beginnings, and what computing each of them once would save.

Every distinct beginning of a conversation is a node.  What a node's subtree holds is read
off an Euler tour: the tour enters and leaves every node once, so the subtree's nodes are
those entered between the two.  The tour is a linked list, whose order is found by list
ranking; running sums over it then answer for all subtrees at once, however deep or
lopsided the tree is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shiftwatch.llm.list_ranking import AT_ONCE, rank_list
from shiftwatch.llm.scratch import Scratch
from shiftwatch.llm.turns import STRETCH, in_order, running

#: Arcs per block of running sums, and groups that the children of one node are dealt to.
BLOCK = 1 << 16
SIBLING_GROUPS = 1024
KEY = ("depth", "key_1", "key_2")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's beginnings of every length: their key, their parent's, and the last text's bytes.

    The key combines 128 bits of hashes of the turns with their places, so equal beginnings
    share it and others do not.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    numbered = in_order(turns.select("conv_id", "turn", *[c.alias(n) for c, n in zip(said, ("role", "text"))])).select(
        "conv_id",
        F.col("place").alias("depth"),
        F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("place", "role", "text").alias("hash_1"),
        F.xxhash64("text", "role", "place").alias("hash_2"),
    )
    keys = {f"key_{i}": F.col(f"hash_{i}") for i in (1, 2)}
    keyed = running(numbered, F.floor(F.col("depth") / STRETCH), ["depth"], keys, F.bit_xor, Column.bitwiseXOR)
    parent = [F.col(f"key_{i}").bitwiseXOR(F.col(f"hash_{i}")).alias(f"parent_{i}") for i in (1, 2)]
    root = [F.lit(0).cast("long").alias(c) for c in (*KEY, "bytes", "parent_1", "parent_2")]
    return keyed.select("conv_id", *KEY, "bytes", *parent).union(conversations.select("conv_id", *root))


def _nodes(members: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per node: a number, its smallest member, its parent's number and smallest member."""
    nodes = members.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("bytes", "parent_1", "parent_2")],
    )
    nodes = scratch.save(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("key_1").alias("parent_1"),
        F.col("key_2").alias("parent_2"),
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    return scratch.save(nodes.join(parents, ["depth", "parent_1", "parent_2"], "left"), "nodes")


def _siblings(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next sibling of each node that has one, and each parent's first child and number of children.

    Children are linked within groups first, so the children of a common beginning are
    spread over as many tasks.
    """
    children = nodes.where("parent IS NOT NULL").select(
        "parent", "node", F.pmod(F.xxhash64("node"), F.lit(SIBLING_GROUPS)).alias("group")
    )
    groups = children.groupBy("parent", "group").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
    of_parent = Window.partitionBy("parent").orderBy("group")
    next_group = groups.select("parent", "group", F.lead("first").over(of_parent).alias("next_first"))
    in_group = F.lead("node").over(Window.partitionBy("parent", "group").orderBy("node"))
    linked = children.withColumn("sibling", in_group).join(next_group, ["parent", "group"])
    parents = groups.groupBy(F.col("parent").alias("node")).agg(
        F.min_by("first", "group").alias("child"), F.sum("n").alias("n_children")
    )
    return linked.select("node", F.coalesce("sibling", "next_first").alias("sibling")), parents


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, at_once: int = AT_ONCE
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of shared beginnings, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name further ones (``conv_id``) without turns, which end at the root.

    Nodes: ``conv_id`` (smallest member; with ``depth`` it identifies the node), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: over the subtree, the bytes of each node's last text times its members
    but one.  Ends: ``conv_id``, ``end_conv_id`` and ``depth`` of the node with all its turns.

    NULL roles and texts count as empty ones, turns without a number come first, and rows
    without a ``conv_id`` are ignored.  No conversations give no nodes.  ``at_once`` is the
    number of arcs that one task may rank.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    members = scratch.save(prefixes(turns, ids.where("conv_id IS NOT NULL").distinct()), "members")
    nodes = _nodes(members, scratch)
    siblings, parents = _siblings(nodes)
    nodes = scratch.save(nodes.join(siblings, "node", "left").join(parents, "node", "left"), "linked")

    # A node is entered by arc 2n and left by arc 2n + 1.
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    onward = F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1))
    arcs = nodes.select(
        F.inline(
            F.array(
                F.struct(enter.alias("id"), F.coalesce(F.col("child") * 2, leave).alias("next")),
                F.struct(leave.alias("id"), onward.alias("next")),
            )
        )
    )
    places = rank_list(arcs, scratch, at_once)
    values = nodes.select(
        enter.alias("id"),
        F.col("child").isNull().cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    tour = scratch.save(places.join(values, "id", "left").na.fill(0), "tour")
    sums = _subtree_sums(tour)
    whole = nodes.join(sums, "node").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaf").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
    )
    ends = members.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    places_of = nodes.select(*KEY, F.col("conv_id").alias("end_conv_id"))
    return whole, ends.join(places_of, list(KEY)).select("conv_id", "end_conv_id", "depth")


def _subtree_sums(tour: DataFrame) -> DataFrame:
    """Per node, the sums of ``leaf`` and ``saved`` over the arcs from entering it to leaving it."""
    names = ("leaf", "saved")
    blocks = tour.withColumn("block", F.floor(F.col("position") / BLOCK))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("block")
        .agg(*[F.sum(n).alias(n) for n in names])
        .select("block", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in names])
    )
    within = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    summed = blocks.withColumns({f"to_{n}": F.sum(n).over(within) for n in names}).join(before, "block")
    entering = F.col("id") % 2 == 0
    # The sum up to leaving, less the sum up to entering without the node itself.
    parts = {n: F.col(f"before_{n}") + F.col(f"to_{n}") for n in names}
    return summed.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(
        *[F.sum(F.when(entering, F.col(n) - part).otherwise(part)).alias(n) for n, part in parts.items()]
    )
