"""Merge the common beginnings of conversations into a prefix tree.

A node is a distinct sequence of first turns; conversations that begin with it
are its members.  The tree tells how much text a shared prefix cache saves.

Depths are cut in halves, halves again, down to single turns.  Going up, digests
of turns are joined to digests of blocks of 2, 4, 8.. turns.  Going down, each cut
names the prefix above it, from the name at the block's start and the digest of the
half above the cut.  All blocks of one size, the upper and the lower ones of every
conversation, are worked on in one job, so the number of jobs grows with the
logarithm of the longest conversation, and their rows together are a few times the
turns.  Below its last shared turn, a conversation is a branch of its own; the
totals of each branch are grafted onto every node above it.

Texts are read once; later steps move digests and numbers.  A conversation of any
length is spread over its blocks, and common prefixes are summed inside tasks
first.  Names are SHA-256 digests.

Turns are ordered by ``turn`` (NULL first, ties by role and text).  A NULL role or
text is empty.  Rows of one conversation that agree in everything stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import saved

TURNS_PER_BLOCK = 4096


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``depth``, 1 for the first.

    Ranks run inside ranges of turn numbers, so a long conversation is never
    sorted in one task."""
    whole = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ranged = whole.withColumn("_range", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-1 << 62)))
    inside = Window.partitionBy("conv_id", "_range").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("conv_id", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "conv_id", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (ranged.withColumn("_place", F.row_number().over(inside)).join(starts, ["conv_id", "_range"])
            .select("conv_id", "turn", "role", "text", (F.col("_start") + F.col("_place")).alias("depth")))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, name, size) for turns (conv_id, depth, digest, size): the
    name and the bytes of every prefix, the empty one of depth 0 included."""
    longest = turns.agg(F.max("depth")).first()[0] or 0
    blocks = [turns.select("conv_id", (F.col("depth") - 1).alias("block"), "digest", "size")]
    while 1 << len(blocks) <= longest:
        half = lambda at, column: F.max(F.when(F.col("block") % 2 == at, F.col(column)))
        pairs = blocks[-1].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block")).agg(
            half(0, "digest").alias("_upper"), half(1, "digest").alias("_lower"), F.sum("size").alias("size"))
        blocks.append(saved(pairs.where("_lower IS NOT NULL").select(
            "conv_id", "block", _digest("_upper", "_lower").alias("digest"), "size"), "turn-blocks"))
    prefixes = conversations.select("conv_id", F.lit(0).cast("bigint").alias("block"),
                                    F.unhex(F.lit("")).alias("name"), F.lit(0).cast("bigint").alias("size"))
    for upper in reversed(blocks):
        starts = prefixes.withColumn("block", F.col("block") * 2)
        half = upper.select("conv_id", "block", "digest", F.col("size").alias("_more"))
        cuts = starts.join(half, ["conv_id", "block"]).select(
            "conv_id", (F.col("block") + 1).alias("block"), _digest("name", "digest").alias("name"),
            (F.col("size") + F.col("_more")).alias("size"))
        prefixes = saved(starts.union(cuts), "prefixes")
    return prefixes.withColumnRenamed("block", "depth")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all prefixes of ``turns`` (conv_id, turn, role, text), and where
    conversations end in it.

    Nodes: conv_id (smallest member; with depth it tells the node), depth,
    parent_conv_id (NULL for the root), n_convs, n_children, n_leaves and
    saved_tokens, the bytes that members repeat in the node's subtree.  Ends:
    conv_id and depth of the last node, and the ``member`` that ends there.
    ``conversations`` (conv_id) adds those without a turn; without any
    conversation there is no node."""
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    known = saved(in_order(turns).select("conv_id", "depth", F.unhex(F.sha2(whole, 256)).alias("digest"),
                                         F.octet_length("text").cast("bigint").alias("size")), "turns")
    members = known.select("conv_id")
    if conversations is not None:
        members = members.union(conversations.select("conv_id"))
    prefixes = _prefixes(known, members.distinct())

    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("above"),
                            F.col("size").alias("before"))
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("_length"))
    paths = saved(prefixes.join(above, ["conv_id", "depth"], "left").join(lengths, "conv_id").select(
        "conv_id", "depth", "name", "above", F.coalesce("before", F.lit(0)).alias("before"), "size",
        (F.col("depth") == F.col("_length")).alias("last")), "paths")

    nodes = saved(paths.groupBy("depth", "name").agg(
        F.min(F.struct("conv_id", "above", "before")).alias("_first"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if("last").alias("_ends")).select(
        "_first.*", "depth", "name", "n_convs", (F.col("_ends") == F.col("n_convs")).alias("_leaf")), "nodes")
    # a conversation is first in its own branch; above it, all of its turns are repeats
    branches = nodes.groupBy("conv_id").agg(F.min("before").alias("_from"), F.max(F.col("_leaf").cast("int")).alias("_leaf"))
    ends = paths.where("last").select("conv_id", "size").join(branches, "conv_id", "left").select(
        "conv_id", F.coalesce("_from", "size").alias("_from"), F.coalesce("_leaf", F.lit(0)).alias("_leaf"))
    totals = paths.join(ends, "conv_id").groupBy("depth", "name").agg(
        F.sum("_leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("_from") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), F.col("name").alias("above"),
                           (F.col("depth") + 1).alias("depth"))
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("name"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    tree = (nodes.drop("_leaf", "before").join(totals, ["depth", "name"]).join(children, ["depth", "name"], "left")
            .join(parents, ["depth", "above"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens"))
    last = paths.where("last").select(F.col("conv_id").alias("member"), "depth", "name").join(
        nodes.select("conv_id", "depth", "name"), ["depth", "name"]).select("conv_id", "depth", "member")
    return tree, last


def _hashed_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's members, fed in order; a node may span batches."""
    node, digest, done = None, None, []
    for batch in batches:
        for conv_id, depth, member in zip(*[column.to_pylist() for column in batch.columns]):
            if (conv_id, depth) == node:
                digest.update(b",%d" % member)
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(b"%d" % member)
        if done:
            yield pa.record_batch(list(zip(*done)), names=["conv_id", "depth", "ends_sha256"])
            done = []
    if node is not None:
        yield pa.record_batch([[value] for value in (*node, digest.hexdigest())],
                              names=["conv_id", "depth", "ends_sha256"])


def hashed_ends(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): digest of the ascending, comma-joined members
    that end at a node.  Members pass in sorted order, so none are held."""
    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ordered.select("conv_id", "depth", "member").mapInArrow(
        _hashed_groups, "conv_id bigint, depth bigint, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the members that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    return (nodes.join(hashed_ends(ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))))
