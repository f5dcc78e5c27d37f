"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodeforge.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``edges`` run from a larger node ``u`` to a smaller node ``v``.  The large
    star moves the neighbours above a node, the small star those below it and
    the node itself.
    """
    seen = edges.union(edges.select(F.col("v"), F.col("u"))) if large else edges
    least = seen.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    if large:
        moved = seen.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = seen.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
    return moved.where(F.col("u") > F.col("v")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link downwards, to a node that has none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return seen.where("down + up > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v); the root is the smallest node of its component.

    Every round writes its links, so plans stay short; the rounds needed grow
    with the logarithm of the longest chain.  A node with very many links is
    only aggregated and joined, never gathered.
    """
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") > F.col("v")).distinct()
    edges = stored(edges)
    while not _settled(edges):
        edges = stored(_star(_star(edges, True), False))
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
