"""Graph-collection jobs: many small labelled graphs sharing one node and edge table.

``graph_nodes`` holds every node with its owning ``graph_id``; an edge counts
inside the collection when both ends are nodes of the same graph.  Graphs are
small, so per-graph windows are bounded by graph size, while collection-wide
steps are aggregations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeforge.functions import vectors as V
from nodeforge.functions.hashing import h, hash_bucket
from nodeforge.operators.metrics import class_weights as class_weight_table
from nodeforge.operators.ordering import global_rank
from nodeforge.sources.tables import Tables
from nodeforge.training import graphs as GT

N_LABELS = 7
ATTR_WIDTH = 4


def inner_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge rows whose two ends are nodes of one graph (repeats and self-loops kept)."""
    s = nodes.select(F.col("node_id").alias("src"), F.col("graph_id").alias("_gs"))
    d = nodes.select(F.col("node_id").alias("dst"), F.col("graph_id").alias("_gd"))
    e = edges.join(s, "src").join(d, "dst").where(F.col("_gs") == F.col("_gd"))
    return e.select("src", "dst", F.col("_gs").alias("graph_id"))


def bad_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge rows with an unknown end or joining two graphs, with the reason."""
    s = nodes.select(F.col("node_id").alias("src"), F.col("graph_id").alias("_gs"))
    d = nodes.select(F.col("node_id").alias("dst"), F.col("graph_id").alias("_gd"))
    e = edges.join(s, "src", "left").join(d, "dst", "left")
    reason = F.when(F.col("_gs").isNull() | F.col("_gd").isNull(), "unknown_end").when(
        F.col("_gs") != F.col("_gd"), "crosses_graphs"
    )
    return e.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("src", "dst", "reason")


def aggregate_messages_max(spark: SparkSession, base: str) -> DataFrame:
    """Largest neighbour label reaching each node and the number of messages."""
    t = Tables(spark, base)
    e = inner_edges(t.graph_nodes, t.graph_edges)
    lab = t.graph_nodes.select(F.col("node_id").alias("src"), "node_label")
    agg = e.join(lab, "src").groupBy(F.col("dst").alias("node_id")).agg(
        F.max("node_label").alias("max_label"), F.count(F.lit(1)).alias("n_msgs")
    )
    out = t.graph_nodes.select("node_id").join(agg, "node_id", "left")
    return out.select("node_id", F.col("max_label").cast("int"), F.coalesce("n_msgs", F.lit(0)).alias("n_msgs"))


_IE_SQL = """select e.src, e.dst, a.graph_id from graph_edges e join graph_nodes a on a.node_id = e.src
  join graph_nodes b on b.node_id = e.dst where a.graph_id = b.graph_id"""

AGGREGATE_MESSAGES_MAX_SQL = f"""
with e as ({_IE_SQL}),
m as (select e.dst, max(n.node_label) as max_label, count(*) as n_msgs from e join graph_nodes n on n.node_id = e.src group by e.dst)
select g.node_id, m.max_label::int as max_label, coalesce(m.n_msgs, 0) as n_msgs from graph_nodes g left join m on m.dst = g.node_id
"""


def graph_conv_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum-aggregation convolution with unit weights: own label plus neighbour labels."""
    t = Tables(spark, base)
    e = inner_edges(t.graph_nodes, t.graph_edges)
    lab = t.graph_nodes.select(F.col("node_id").alias("src"), F.col("node_label").cast("double").alias("xj"))
    agg = e.join(lab, "src").groupBy(F.col("dst").alias("node_id")).agg(F.sum("xj").alias("s"), F.count(F.lit(1)).alias("n_in"))
    out = t.graph_nodes.join(agg, "node_id", "left")
    return out.select(
        "node_id", (F.col("node_label").cast("double") + F.coalesce("s", F.lit(0.0))).alias("value"),
        F.coalesce("n_in", F.lit(0)).alias("n_in"),
    )


GRAPH_CONV_SUM_SQL = f"""
with e as ({_IE_SQL}),
m as (select e.dst, sum(n.node_label::double) as s, count(*) as n_in from e join graph_nodes n on n.node_id = e.src group by e.dst)
select g.node_id, g.node_label + coalesce(m.s, 0) as value, coalesce(m.n_in, 0) as n_in
from graph_nodes g left join m on m.dst = g.node_id
"""


def label_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node, a 7-wide vector counting neighbour labels over in-edges."""
    e = inner_edges(nodes, edges)
    lab = nodes.select(F.col("node_id").alias("src"), "node_label")
    j = e.join(lab, "src")
    return j.groupBy(F.col("dst").alias("node_id")).agg(
        F.array(*[F.count_if(F.col("node_label") == k).cast("double") for k in range(N_LABELS)]).alias("nbr")
    )


def gin_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Isomorphism-network aggregation (eps 0): own one-hot label plus neighbour one-hots."""
    t = Tables(spark, base)
    counts = label_counts(t.graph_nodes, t.graph_edges)
    own = V.one_hot(F.col("node_label"), N_LABELS)
    out = t.graph_nodes.join(counts, "node_id", "left")
    hvec = F.when(F.col("nbr").isNull(), own).otherwise(V.add(own, F.col("nbr")))
    return out.select("node_id", hvec.alias("h"))


_GIN_COUNTS = ", ".join(f"count(*) filter (where n.node_label = {k})" for k in range(N_LABELS))
_GIN_ENTRIES = ", ".join(
    f"((case when g.node_label = {k} then 1 else 0 end) + coalesce(c.nb[{k + 1}], 0))::double" for k in range(N_LABELS)
)

GIN_AGGREGATE_SQL = f"""
with e as ({_IE_SQL}),
c as (select e.dst, [{_GIN_COUNTS}] as nb from e join graph_nodes n on n.node_id = e.src group by e.dst)
select g.node_id, [{_GIN_ENTRIES}] as h
from graph_nodes g left join c on c.dst = g.node_id
"""


def _attrs4(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.size("attrs") == ATTR_WIDTH).withColumn("attrs", V.as_double(F.col("attrs")))


def global_pool_attrs(spark: SparkSession, base: str) -> DataFrame:
    """Per graph: sum and mean of 4-wide node attribute vectors (null when no node counts)."""
    t = Tables(spark, base)
    agg = _attrs4(t.graph_nodes).groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n"), V.sum_per_dim(F.col("attrs"), ATTR_WIDTH).alias("sum")
    )
    out = t.graph_labels.select("graph_id").join(agg, "graph_id", "left")
    return out.select(
        "graph_id", F.coalesce("n", F.lit(0)).alias("n"), "sum",
        F.when(F.col("n") > 0, V.scale(F.col("sum"), F.lit(1.0) / F.col("n"))).alias("mean"),
    )


GLOBAL_POOL_ATTRS_SQL = """
with a as (select graph_id, attrs from graph_nodes where len(attrs) = 4),
s as (select graph_id, count(*) as n, [sum(attrs[1]::double), sum(attrs[2]::double), sum(attrs[3]::double), sum(attrs[4]::double)] as s
      from a group by graph_id)
select l.graph_id, coalesce(s.n, 0) as n, s.s as sum, list_transform(s.s, lambda v: v / s.n) as mean
from graph_labels l left join s using (graph_id)
"""


def batch_norm_attrs(spark: SparkSession, base: str, eps: float = 1e-5) -> DataFrame:
    """Training-mode batch norm of 4-wide attributes with whole-table mean and population variance."""
    t = Tables(spark, base)
    a = _attrs4(t.graph_nodes)
    stats = a.agg(*[F.avg(F.col("attrs")[k]).alias(f"m{k}") for k in range(ATTR_WIDTH)],
                  *[F.var_pop(F.col("attrs")[k]).alias(f"v{k}") for k in range(ATTR_WIDTH)]).first()
    if stats is None or stats["m0"] is None:
        return a.select("node_id", F.col("attrs").alias("y"))
    ys = [(F.col("attrs")[k] - F.lit(stats[f"m{k}"])) / F.lit(math.sqrt(stats[f"v{k}"] + eps)) for k in range(ATTR_WIDTH)]
    return a.select("node_id", F.array(*ys).alias("y"))


BATCH_NORM_ATTRS_SQL = """
with a as (select node_id, attrs from graph_nodes where len(attrs) = 4),
s as (select avg(attrs[1]::double) m1, avg(attrs[2]::double) m2, avg(attrs[3]::double) m3, avg(attrs[4]::double) m4,
             var_pop(attrs[1]::double) v1, var_pop(attrs[2]::double) v2, var_pop(attrs[3]::double) v3, var_pop(attrs[4]::double) v4 from a)
select node_id, [(attrs[1] - m1) / sqrt(v1 + 0.00001), (attrs[2] - m2) / sqrt(v2 + 0.00001),
                 (attrs[3] - m3) / sqrt(v3 + 0.00001), (attrs[4] - m4) / sqrt(v4 + 0.00001)] as y
from a, s
"""


def collection_nodes(nodes: DataFrame, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Node rows of labelled graphs: x = attrs ++ one-hot(label), position in graph, graph label, in-edges."""
    n = nodes.join(labels.select("graph_id", F.col("label").alias("y")), "graph_id")
    x = F.concat(V.as_double(F.coalesce(F.col("attrs"), F.array().cast("array<float>"))), V.one_hot(F.col("node_label"), N_LABELS))
    pos = F.row_number().over(Window.partitionBy("graph_id").orderBy("node_id")) - 1
    ins = inner_edges(nodes, edges).groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("in_edges"))
    return n.join(ins, "node_id", "left").select(
        "graph_id", "node_id", pos.cast("int").alias("node_pos"), x.alias("x"), "y",
        F.coalesce("in_edges", F.lit(0)).alias("in_edges"),
    )


def build_graph_collection(spark: SparkSession, base: str) -> DataFrame:
    """Labelled graph collection: per-node feature vectors, positions, labels and in-degrees."""
    t = Tables(spark, base)
    return collection_nodes(t.graph_nodes, t.graph_edges, t.graph_labels)


def write_graph_collection(spark: SparkSession, base: str, out: str) -> None:
    """Write graphs, nodes and edges sorted by graph_id (so id lookups prune row groups) and the bad edges."""
    t = Tables(spark, base)
    t.graph_labels.repartitionByRange("graph_id").sortWithinPartitions("graph_id").write.mode("overwrite").parquet(f"{out}/graphs")
    collection_nodes(t.graph_nodes, t.graph_edges, t.graph_labels).repartitionByRange("graph_id").sortWithinPartitions(
        "graph_id", "node_pos").write.mode("overwrite").parquet(f"{out}/nodes")
    inner_edges(t.graph_nodes, t.graph_edges).repartitionByRange("graph_id").sortWithinPartitions("graph_id").write.mode(
        "overwrite").parquet(f"{out}/edges")
    bad_edges(t.graph_nodes, t.graph_edges).write.mode("overwrite").parquet(f"{out}/bad_edges")


BUILD_GRAPH_COLLECTION_SQL = f"""
with e as ({_IE_SQL}), ins as (select dst, count(*) as k from e group by dst)
select n.graph_id, n.node_id, (row_number() over (partition by n.graph_id order by n.node_id) - 1)::int as node_pos,
  list_concat(list_transform(coalesce(n.attrs, []), lambda v: v::double),
              list_transform(range(7), lambda k: case when n.node_label = k then 1.0 else 0.0 end)) as x,
  l.label as y, coalesce(ins.k, 0) as in_edges
from graph_nodes n join graph_labels l using (graph_id) left join ins on ins.dst = n.node_id
"""


def fetch_graphs(nodes: DataFrame, edges: DataFrame, labels: DataFrame, wanted: DataFrame, max_literal_ids: int = 10_000) -> DataFrame:
    """Graphs with the requested ids, with node and edge counts.

    A short id list is turned into an ``IN`` filter that Parquet can use to
    skip row groups of a collection stored sorted by ``graph_id``; a long list
    becomes a semi-join.
    """
    ids = wanted.select("graph_id").distinct()
    n_ids = ids.count()
    if n_ids <= max_literal_ids:
        id_list = [r[0] for r in ids.collect()]
        sel_labels = labels.where(F.col("graph_id").isin(id_list))
        sel_nodes = nodes.where(F.col("graph_id").isin(id_list))
    else:
        sel_labels = labels.join(ids, "graph_id", "left_semi")
        sel_nodes = nodes.join(ids, "graph_id", "left_semi")
    n_nodes = sel_nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    n_edges = edges.join(sel_nodes.select(F.col("node_id").alias("src"), "graph_id"), "src").groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_edges")
    )
    out = sel_labels.join(n_nodes, "graph_id", "left").join(n_edges, "graph_id", "left")
    return out.select("graph_id", "label", F.coalesce("n_nodes", F.lit(0)).alias("n_nodes"),
                      F.coalesce("n_edges", F.lit(0)).alias("n_edges"))


def fetch_graphs_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Fetch the graphs whose id is 5 modulo 97, with node and edge counts."""
    t = Tables(spark, base)
    wanted = t.graph_labels.where(F.pmod(F.col("graph_id"), F.lit(97)) == 5)
    return fetch_graphs(t.graph_nodes, t.graph_edges, t.graph_labels, wanted)


FETCH_GRAPHS_BY_ID_SQL = """
with w as (select graph_id, label from graph_labels where graph_id % 97 = 5)
select w.graph_id, w.label,
  (select count(*) from graph_nodes n where n.graph_id = w.graph_id) as n_nodes,
  (select count(*) from graph_edges e join graph_nodes n on n.node_id = e.src where n.graph_id = w.graph_id) as n_edges
from w
"""


def passing_graphs(nodes: DataFrame, edges: DataFrame, labels: DataFrame, min_nodes: int = 10) -> DataFrame:
    """Graph ids with at least ``min_nodes`` nodes and no edge leaving the graph."""
    size = nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n"))
    s = nodes.select(F.col("node_id").alias("src"), F.col("graph_id"))
    d = nodes.select(F.col("node_id").alias("dst"), F.col("graph_id").alias("_gd"))
    leaving = edges.join(s, "src").join(d, "dst", "left").where(
        F.col("_gd").isNull() | (F.col("_gd") != F.col("graph_id"))
    ).select("graph_id").distinct()
    return labels.select("graph_id").join(size.where(F.col("n") >= min_nodes), "graph_id", "left_semi").join(
        leaving, "graph_id", "left_anti"
    )


def filter_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Nodes of whole graphs with at least 10 nodes and no edge leaving the graph."""
    t = Tables(spark, base)
    ok = passing_graphs(t.graph_nodes, t.graph_edges, t.graph_labels)
    return t.graph_nodes.join(ok, "graph_id", "left_semi").select("node_id", "graph_id", "node_label")


def write_filtered_graphs(spark: SparkSession, base: str, out: str) -> None:
    t = Tables(spark, base)
    ok = passing_graphs(t.graph_nodes, t.graph_edges, t.graph_labels)
    nodes = t.graph_nodes.join(ok, "graph_id", "left_semi")
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    t.graph_edges.join(nodes.select(F.col("node_id").alias("src")), "src", "left_semi").write.mode("overwrite").parquet(f"{out}/edges")
    t.graph_labels.join(ok, "graph_id", "left_semi").write.mode("overwrite").parquet(f"{out}/graphs")


FILTER_GRAPHS_SQL = """
with big as (select graph_id from graph_nodes group by graph_id having count(*) >= 10),
leave as (select distinct a.graph_id from graph_edges e join graph_nodes a on a.node_id = e.src
          left join graph_nodes b on b.node_id = e.dst where b.graph_id is null or b.graph_id <> a.graph_id),
ok as (select graph_id from graph_labels where graph_id in (select graph_id from big) and graph_id not in (select graph_id from leave))
select node_id, graph_id, node_label from graph_nodes where graph_id in (select graph_id from ok)
"""


def graph_collection_stats(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary: graphs, empty graphs, nodes, inner edges, classes and attribute widths."""
    t = Tables(spark, base)
    labels, nodes = t.graph_labels, t.graph_nodes
    in_coll = nodes.join(labels.select("graph_id"), "graph_id", "left_semi")
    g = labels.agg(F.count(F.lit(1)).alias("n_graphs"), F.count_distinct("label").alias("n_classes"))
    empty = labels.join(nodes.select("graph_id").distinct(), "graph_id", "left_anti").agg(F.count(F.lit(1)).alias("n_empty"))
    n = in_coll.agg(F.count(F.lit(1)).alias("n_nodes"))
    w = nodes.agg(
        F.max(F.size("attrs")).alias("_mx"), F.min(F.when(F.col("attrs").isNotNull(), F.size("attrs"))).alias("min_width"),
        F.count_if(F.col("attrs").isNull()).alias("null_attrs"),
    )
    e = inner_edges(nodes, t.graph_edges).agg(F.count(F.lit(1)).alias("n_edges"))
    parts = [g, empty, n, e, w]
    vals = {}
    for p in parts:
        vals.update(p.first().asDict())
    spark_ = labels.sparkSession
    out = spark_.createDataFrame(
        [(vals["n_graphs"], vals["n_empty"], vals["n_nodes"], vals["n_edges"], vals["n_classes"],
          vals["_mx"] if vals["_mx"] is None or vals["_mx"] >= 0 else None, vals["min_width"], vals["null_attrs"])],
        "n_graphs long, n_empty long, n_nodes long, n_edges long, n_classes long, max_width int, min_width int, null_attrs long",
    )
    return out


GRAPH_COLLECTION_STATS_SQL = f"""
select (select count(*) from graph_labels) as n_graphs,
  (select count(*) from graph_labels where graph_id not in (select graph_id from graph_nodes)) as n_empty,
  (select count(*) from graph_nodes where graph_id in (select graph_id from graph_labels)) as n_nodes,
  (select count(*) from ({_IE_SQL})) as n_edges,
  (select count(distinct label) from graph_labels) as n_classes,
  (select max(len(attrs))::int from graph_nodes) as max_width,
  (select min(len(attrs))::int from graph_nodes) as min_width,
  (select count(*) from graph_nodes where attrs is null) as null_attrs
"""


def simple_undirected_edges(spark: SparkSession, base: str) -> DataFrame:
    """Repeated and opposite edge rows collapsed to one unordered pair, with the row count."""
    e = Tables(spark, base).graph_edges
    return e.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.count(F.lit(1)).alias("n"))


SIMPLE_UNDIRECTED_EDGES_SQL = "select least(src, dst) as a, greatest(src, dst) as b, count(*) as n from graph_edges group by 1, 2"


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Inverse-frequency class weights over the whole collection, summing to one."""
    return class_weight_table(Tables(spark, base).graph_labels, "label").select("label", "n", "weight")


CLASS_WEIGHTS_SQL = """
select label, count(*) as n, (1.0 / count(*)) / sum(1.0 / count(*)) over () as weight
from graph_labels where label is not null group by label
"""


def assign_batches(df: DataFrame, key: str, size: int) -> DataFrame:
    """Consecutive batches of ``size`` rows in ``key`` order; the last batch keeps the rest."""
    r = global_rank(df, [key], "_rank")
    return r.withColumn("batch_id", F.floor(F.col("_rank") / size).cast("long")).withColumn(
        "pos", F.pmod(F.col("_rank"), F.lit(size)).cast("int")
    ).drop("_rank")


def assign_graph_batches(spark: SparkSession, base: str, size: int = 32) -> DataFrame:
    """Mini-batches of 32 graphs in id order."""
    return assign_batches(Tables(spark, base).graph_labels.select("graph_id"), "graph_id", size)


ASSIGN_GRAPH_BATCHES_SQL = """
select graph_id, (r // 32)::bigint as batch_id, (r % 32)::int as pos
from (select graph_id, row_number() over (order by graph_id) - 1 as r from graph_labels)
"""


def holdout_split(labels: DataFrame, test: float = 0.2, seed: int = 999) -> DataFrame:
    """Whole graphs held out: the first ceil(test*n) by seeded hash are 'test'."""
    n = labels.count()
    n_test = math.ceil(test * n - 1e-9)
    hv = h(seed, "holdout", F.col("graph_id"))
    r = global_rank(labels.withColumn("_h", hv), ["_h", "graph_id"], "_rank", bucket=hash_bucket(F.col("_h")))
    return r.select("graph_id", F.when(F.col("_rank") < n_test, "test").otherwise("train").alias("split"), "label")


def holdout_graph_split(spark: SparkSession, base: str) -> DataFrame:
    """20 percent of graphs held out for testing, repeatable from seed 999."""
    return holdout_split(Tables(spark, base).graph_labels)


HOLDOUT_GRAPH_SPLIT_SQL = """
select graph_id, case when r < ceil(0.2 * (select count(*) from graph_labels)) then 'test' else 'train' end as split, label
from (select *, row_number() over (order by ('0x' || substr(md5('999:holdout:' || graph_id), 1, 15))::bigint, graph_id) - 1 as r
      from graph_labels)
"""


def sample_graphs(spark: SparkSession, base: str, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` graphs with the smallest seeded hash, with node and distinct undirected edge counts."""
    t = Tables(spark, base)
    picked = t.graph_labels.withColumn("_h", h(seed, "sample", F.col("graph_id"))).orderBy("_h", "graph_id").limit(n)
    picked = picked.select("graph_id", "label")
    # at most n ids: a bounded broadcast
    nodes = t.graph_nodes.join(F.broadcast(picked.select("graph_id")), "graph_id", "left_semi")
    n_nodes = nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    e = inner_edges(nodes, t.graph_edges).where(F.col("src") != F.col("dst"))
    n_edges = e.select("graph_id", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().groupBy(
        "graph_id").agg(F.count(F.lit(1)).alias("n_edges"))
    out = picked.join(n_nodes, "graph_id", "left").join(n_edges, "graph_id", "left")
    return out.select("graph_id", "label", F.coalesce("n_nodes", F.lit(0)).alias("n_nodes"),
                      F.coalesce("n_edges", F.lit(0)).alias("n_edges"))


SAMPLE_GRAPHS_SQL = f"""
with p as (select graph_id, label from graph_labels
           order by ('0x' || substr(md5('42:sample:' || graph_id), 1, 15))::bigint, graph_id limit 20),
e as (select distinct graph_id, least(src, dst) a, greatest(src, dst) b from ({_IE_SQL}) where src <> dst)
select p.graph_id, p.label, (select count(*) from graph_nodes n where n.graph_id = p.graph_id) as n_nodes,
       (select count(*) from e where e.graph_id = p.graph_id) as n_edges
from p
"""


def topk_pool(nodes: DataFrame, score: str, ratio: float = 0.5) -> DataFrame:
    """Keep the best ceil(ratio*n) nodes per graph by score (ties to lower node_id), rank from 1."""
    w = Window.partitionBy("graph_id").orderBy(F.col(score).desc(), F.col("node_id"))
    cnt = F.count(F.lit(1)).over(Window.partitionBy("graph_id"))
    r = nodes.withColumn("rank", F.row_number().over(w)).withColumn("_n", cnt)
    return r.where(F.col("rank") <= F.ceil(F.col("_n") * F.lit(ratio))).drop("_n")


def topk_pool_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Best-scoring half of each graph's nodes (score = first attribute), features scaled by it."""
    a = _attrs4(Tables(spark, base).graph_nodes).withColumn("score", F.col("attrs")[0])
    kept = topk_pool(a, "score")
    return kept.select("graph_id", "node_id", F.col("rank").cast("int"), V.scale(F.col("attrs"), F.col("score")).alias("scaled"))


TOPK_POOL_NODES_SQL = """
with a as (select graph_id, node_id, attrs, attrs[1]::double as s from graph_nodes where len(attrs) = 4),
r as (select *, row_number() over (partition by graph_id order by s desc, node_id) as rk,
             count(*) over (partition by graph_id) as n from a)
select graph_id, node_id, rk::int as rank, list_transform(attrs, lambda v: v::double * s) as scaled
from r where rk <= ceil(n * 0.5)
"""


# ---------------------------------------------------------------- per-graph transforms


def map_graph_records(records: DataFrame, transform, schema: str | None = None) -> DataFrame:
    """Apply ``transform`` to every graph record, as a dataset applies a transform on read or before saving.

    ``transform`` takes and returns a dict with the record's fields (``x`` as
    an (n_nodes x width) array, ``src``/``dst`` as arrays of node positions);
    it runs in the tasks on Arrow batches, one graph at a time, so a graph
    never leaves its task.
    """
    out_schema = schema or "graph_id long, y int, n_nodes int, x array<double>, src array<int>, dst array<int>"

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                n = int(r.n_nodes)
                x = np.asarray(r.x, dtype=float).reshape(n, -1) if n else np.zeros((0, 0))
                g = transform({"graph_id": r.graph_id, "y": r.y, "x": x, "src": np.asarray(r.src, dtype=np.int64),
                               "dst": np.asarray(r.dst, dtype=np.int64)})
                rows.append({"graph_id": g["graph_id"], "y": g["y"], "n_nodes": int(len(g["x"])),
                             "x": np.asarray(g["x"], dtype=float).ravel().tolist(),
                             "src": np.asarray(g["src"]).astype(int).tolist(), "dst": np.asarray(g["dst"]).astype(int).tolist()})
            if rows:
                yield pd.DataFrame(rows)

    return records.mapInPandas(run, out_schema)


def normalize_and_undirect(g: dict) -> dict:
    """Node features divided by their row sum (rows summing to 0 kept) and every edge present in both directions once."""
    x = g["x"]
    s = x.sum(axis=1, keepdims=True) if len(x) else np.zeros((0, 1))
    x = np.divide(x, s, out=np.array(x, dtype=float), where=s != 0)
    pairs = np.unique(np.concatenate([np.stack([g["src"], g["dst"]], 1), np.stack([g["dst"], g["src"]], 1)]), axis=0) \
        if len(g["src"]) else np.zeros((0, 2), dtype=np.int64)
    return {**g, "x": x, "src": pairs[:, 0], "dst": pairs[:, 1]}


def map_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled graph after a per-graph transform (feature row-normalisation, undirected edges)."""
    t = Tables(spark, base)
    attrs = F.transform(F.sequence(F.lit(0), F.lit(ATTR_WIDTH - 1)),
                        lambda k: F.coalesce(F.get(F.col("attrs"), k).cast("double"), F.lit(0.0)))
    node_x = t.graph_nodes.select("graph_id", "node_id", F.concat(attrs, V.one_hot(F.col("node_label"), N_LABELS)).alias("x"))
    graphs = t.graph_labels.select("graph_id", F.col("label").alias("y"), F.lit("all").alias("split"))
    recs = GT.graph_records(node_x, inner_edges(t.graph_nodes, t.graph_edges), graphs, ATTR_WIDTH + N_LABELS)
    return map_graph_records(recs.select("graph_id", "y", "n_nodes", "x", "src", "dst"), normalize_and_undirect)
