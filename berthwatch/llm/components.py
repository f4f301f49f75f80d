"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """Map each node of `links` (columns a and b, long) to a root shared by its component.

    Every round, each node joins the neighbour, or itself, that comes first in
    an order drawn anew by hashing; links are then redrawn between the joined
    nodes.  A constant share of the nodes disappears each round, whatever the
    shape of the graph.  Returns columns node and root; nodes without links to
    others are left out.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        turn += 1
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("turn"), F.col(c).alias("node"))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(
            ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min(first("b")), F.min(first("a"))).alias("m"))
            .select("node", F.col("m.node").alias("into")), "joined")
        if roots is None:
            roots = joined.withColumnRenamed("into", "root")
        else:
            roots = stored(
                roots.join(joined.withColumnRenamed("node", "root"), "root", "left")
                .select("node", F.coalesce("into", "root").alias("root")), "roots")
        links = stored(
            links.join(joined.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
