"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its least
    neighbour.  A node's neighbours are never gathered: their minimum is an
    aggregate, and each edge is rewritten on its own."""
    if large:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the least node
    that can be reached.

    Alternates the two star steps, which roughly halve the distance to the
    root each time, until the edges no longer change."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = saved(edges, "links")
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        edges = saved(_star(_star(edges, large=True), large=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` of the graph behind ``roots`` (node, root) with further
    ``links`` (a, b).  Only the graph of old components is walked, so the work
    goes with the new links and not with all earlier ones."""
    ends = links
    for end in ("a", "b"):
        known = roots.select(F.col("node").alias(end), F.col("root").alias("_root"))
        ends = ends.join(known, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    moves = components(ends.select("a", "b"))
    moved = (roots.join(moves.select(F.col("node").alias("root"), F.col("root").alias("_to")), "root", "left")
             .select("node", F.coalesce("_to", "root").alias("root")))
    return moved.union(moves.join(roots, "node", "left_anti"))
