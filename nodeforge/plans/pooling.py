"""Hierarchical pooling of the graph collection: cluster fitness and coarsened graphs.

Every node is the centre of a cluster made of itself and its in-neighbours.
Members are weighted by attention against the cluster's element-wise maximum
(a linear map of it), the cluster vector is the weighted sum of its members,
and a local-extremum convolution of the cluster vectors, squashed by a
sigmoid, is the node's fitness as a cluster centre.  The best-scoring half of
the clusters of each graph is kept, and kept clusters are linked by
``S^T A S`` (S: member weights, A: edges with self-loops), i.e. through
members they share and through edges between their members.

All steps are joins and aggregations keyed by graph and node; the layer
weights are fixed by a seed (the state before training) and enter the plan as
literals of the feature width.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeforge.functions import vectors as V
from nodeforge.operators import graph as G
from nodeforge.plans import collection as CO
from nodeforge.sources.tables import Tables

WIDTH = CO.ATTR_WIDTH + CO.N_LABELS


def pooling_weights(width: int = WIDTH, seed: int = 7) -> dict[str, np.ndarray]:
    """Seeded start weights: cluster map (width x width), attention (2 width), three fitness maps."""
    rng = np.random.default_rng(seed)
    a = np.sqrt(6.0 / (2 * width))
    return {
        "Wq": rng.uniform(-a, a, (width, width)), "bq": np.zeros(width),
        "att": rng.uniform(-a, a, 2 * width), "b_att": np.zeros(1),
        "w1": rng.uniform(-a, a, width), "b1": np.zeros(1), "w2": rng.uniform(-a, a, width),
        "w3": rng.uniform(-a, a, width), "b3": np.zeros(1),
    }


def _dot(vec: Column, w: np.ndarray) -> Column:
    return sum((vec[i] * F.lit(float(w[i])) for i in range(len(w))), F.lit(0.0))


def _matvec(vec: Column, m: np.ndarray, b: np.ndarray) -> Column:
    return F.array(*[_dot(vec, m[:, j]) + F.lit(float(b[j])) for j in range(m.shape[1])])


def node_vectors(nodes: DataFrame) -> DataFrame:
    """Fixed-width node vectors: four attributes (missing as 0) then a one-hot node label."""
    attrs = F.transform(F.sequence(F.lit(0), F.lit(CO.ATTR_WIDTH - 1)),
                        lambda k: F.coalesce(F.get(F.col("attrs"), k).cast("double"), F.lit(0.0)))
    return nodes.select("graph_id", "node_id", F.concat(attrs, V.one_hot(F.col("node_label"), CO.N_LABELS)).alias("x"))


def cluster_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct inner edges ``(graph_id, src, dst)`` plus a self-loop on every node."""
    inner = CO.inner_edges(nodes, edges).select("graph_id", "src", "dst").distinct()
    loops = nodes.select("graph_id", F.col("node_id").alias("src"), F.col("node_id").alias("dst"))
    return inner.unionByName(loops).distinct()


def clusters(nodes: DataFrame, edges: DataFrame, w: dict, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """Member weights ``S`` (graph_id, member, cluster, score) and cluster vectors (graph_id, node_id, xc)."""
    x = node_vectors(nodes)
    e = cluster_edges(nodes, edges)
    xs = x.select(F.col("node_id").alias("src"), F.col("x").alias("xj"))
    members = e.join(xs, "src")
    xmax = members.groupBy("graph_id", "dst").agg(
        F.array(*[F.max(F.col("xj")[k]) for k in range(width)]).alias("xq"))
    mq = xmax.select("graph_id", "dst", _matvec(F.col("xq"), w["Wq"], w["bq"]).alias("mq"))
    scored = members.join(mq, ["graph_id", "dst"]).withColumn(
        "e", G.leaky_relu(_dot(F.col("mq"), w["att"][:width]) + _dot(F.col("xj"), w["att"][width:]) + F.lit(float(w["b_att"][0])), 0.2))
    s = G.softmax_by_dst(scored, "e", "score")
    xc = s.groupBy("graph_id", F.col("dst").alias("node_id")).agg(
        F.array(*[F.sum(F.col("score") * F.col("xj")[k]) for k in range(width)]).alias("xc"))
    return s.select("graph_id", F.col("src").alias("member"), F.col("dst").alias("cluster"), "score"), xc


def fitness(nodes: DataFrame, edges: DataFrame, w: dict, ratio: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Fitness of every node as a cluster centre and whether its cluster is kept (top ``ratio`` per graph)."""
    S, xc = clusters(nodes, edges, w)
    xc = xc.select("graph_id", "node_id", "xc", _dot(F.col("xc"), w["w1"]).alias("a"), _dot(F.col("xc"), w["w2"]).alias("b"),
                   _dot(F.col("xc"), w["w3"]).alias("c"))
    e = cluster_edges(nodes, edges)
    msg = e.join(xc.select(F.col("node_id").alias("src"), "a"), "src").join(
        xc.select(F.col("node_id").alias("dst"), "b"), "dst").groupBy("graph_id", F.col("dst").alias("node_id")).agg(
        F.sum(F.col("a") + F.lit(float(w["b1"][0])) - F.col("b")).alias("m"))
    fit = xc.join(msg, ["graph_id", "node_id"], "left").select(
        "graph_id", "node_id", "xc",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.coalesce("m", F.lit(0.0)) + F.col("c") + F.lit(float(w["b3"][0])))))).alias("fitness"))
    n = F.count(F.lit(1)).over(Window.partitionBy("graph_id"))
    r = F.row_number().over(Window.partitionBy("graph_id").orderBy(F.col("fitness").desc(), "node_id"))
    kept = r <= F.ceil(F.lit(ratio) * n)
    return fit.select("graph_id", "node_id", "fitness", kept.alias("kept"), "xc"), S


def cluster_fitness(spark: SparkSession, base: str) -> DataFrame:
    """Fitness of every node of the collection as a cluster centre, and whether pooling keeps it."""
    t = Tables(spark, base)
    fit, _ = fitness(t.graph_nodes, t.graph_edges, pooling_weights())
    return fit.select("graph_id", "node_id", "fitness", "kept")


def coarsen(nodes: DataFrame, edges: DataFrame, w: dict) -> tuple[DataFrame, DataFrame]:
    """Kept clusters with pooled vectors ``xc * fitness`` and their links ``S^T A S`` without self-links."""
    fit, S = fitness(nodes, edges, w)
    kept = fit.where("kept").select("graph_id", F.col("node_id").alias("cluster"), "fitness",
                                    F.transform("xc", lambda v: v * F.col("fitness")).alias("x"))
    Sk = S.join(kept.select("graph_id", "cluster"), ["graph_id", "cluster"], "left_semi")
    A = cluster_edges(nodes, edges)
    s1 = Sk.select("graph_id", F.col("member").alias("src"), F.col("cluster").alias("c1"), F.col("score").alias("s1"))
    s2 = Sk.select("graph_id", F.col("member").alias("dst"), F.col("cluster").alias("c2"), F.col("score").alias("s2"))
    links = s1.join(A, ["graph_id", "src"]).join(s2, ["graph_id", "dst"]).groupBy("graph_id", "c1", "c2").agg(
        F.sum(F.col("s1") * F.col("s2")).alias("weight"))
    links = links.where(F.col("c1") != F.col("c2")).select(
        "graph_id", F.col("c1").alias("src_cluster"), F.col("c2").alias("dst_cluster"), "weight")
    return kept, links


def coarsen_graph(spark: SparkSession, base: str) -> DataFrame:
    """Edges of every coarsened graph: kept clusters linked through shared members and member edges."""
    t = Tables(spark, base)
    _, links = coarsen(t.graph_nodes, t.graph_edges, pooling_weights())
    return links
