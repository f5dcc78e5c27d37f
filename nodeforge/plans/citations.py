"""Citation-graph jobs: graph loading, propagation layers, attention and neighbour votes.

Papers are nodes with word features, a topic class and a split; citations
are edges.  The graph is undirected: every distinct citation between two known
papers is stored in both directions and a self-citation becomes one loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeforge.functions.hashing import h
from nodeforge.operators import graph as G
from nodeforge.operators.metrics import class_weights
from nodeforge.operators.ordering import global_rank
from nodeforge.session import content_dir
from nodeforge.sources.tables import Tables, read_if_written, rewritten

N_WORDS = 1000
SPLITS = ("train", "val", "test")


def distinct_words(words) -> F.Column:
    """Distinct non-null word indices of a paper (empty for null)."""
    return F.array_distinct(F.filter(F.coalesce(words, F.array().cast("array<int>")), lambda w: w.isNotNull()))


def word_vector(words) -> F.Column:
    """0/1 vector of width ``N_WORDS`` with a 1 at each word; other indices are left out.

    It is joined from runs of zeros between the sorted words, so each paper's
    words are looked at once and not for every place.
    """
    known = F.array_sort(F.filter(distinct_words(words), lambda w: (w >= 0) & (w < N_WORDS)))
    ends, starts = F.concat(known, F.array(F.lit(N_WORDS))), F.concat(F.array(F.lit(-1)), known)
    runs = F.zip_with(ends, starts, lambda end, start: F.concat(F.array_repeat(F.lit(0.0), end - start - 1), F.array(F.lit(1.0))))
    return F.slice(F.flatten(runs), 1, N_WORDS)  # without the one after the last zeros


def paper_table(papers: DataFrame) -> DataFrame:
    """Papers with ``n_words`` (distinct word indices)."""
    return papers.withColumn("n_words", F.size(distinct_words(F.col("words"))))


def topic_classes(papers: DataFrame) -> DataFrame:
    """Topic dictionary ``(topic, y)``: distinct non-null topics in binary order from 0."""
    topics = papers.where(F.col("topic").isNotNull()).select("topic").distinct()
    return global_rank(topics, ["topic"], "y").withColumn("y", F.col("y").cast("int"))


def known_cites(papers: DataFrame, cites: DataFrame) -> DataFrame:
    """Distinct (citing, cited) pairs whose two ends are papers."""
    ids = papers.select("paper_id")
    return (
        cites.select("citing", "cited")
        .join(ids.withColumnRenamed("paper_id", "citing"), "citing", "left_semi")
        .join(ids.withColumnRenamed("paper_id", "cited"), "cited", "left_semi")
        .distinct()
    )


def dangling_cites(papers: DataFrame, cites: DataFrame) -> DataFrame:
    """Citations with an unknown end, with the side that is unknown."""
    ids = papers.select("paper_id").withColumn("_k", F.lit(True))
    c = cites.join(ids.select(F.col("paper_id").alias("citing"), F.col("_k").alias("_kc")), "citing", "left").join(
        ids.select(F.col("paper_id").alias("cited"), F.col("_k").alias("_kd")), "cited", "left"
    )
    unknown = F.when(F.col("_kc").isNull() & F.col("_kd").isNull(), "both").when(F.col("_kc").isNull(), "citing").otherwise("cited")
    return c.where(F.col("_kc").isNull() | F.col("_kd").isNull()).select("citing", "cited", unknown.alias("unknown_end"))


def citation_edges(papers: DataFrame, cites: DataFrame) -> DataFrame:
    """Undirected stored edges ``(src, dst)``: both directions, self-citation once."""
    return G.undirected(known_cites(papers, cites), "citing", "cited")


def citation_nodes(papers: DataFrame, cites: DataFrame, *more: Column) -> DataFrame:
    """Papers with class, split, word count and degree, and ``more`` columns made from theirs."""
    p = paper_table(papers)
    nodes = p.join(F.broadcast(topic_classes(papers)), "topic", "left")
    deg = citation_edges(papers, cites).groupBy(F.col("src").alias("paper_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return nodes.join(deg, "paper_id", "left").select(
        "paper_id", "y", "split", F.col("n_words").cast("int"), F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"), *more
    )


def build_citation_graph(spark: SparkSession, base: str) -> DataFrame:
    """Node table of the citation graph: class index, split, word count and degree."""
    t = Tables(spark, base)
    return citation_nodes(t.papers, t.cites)


def write_citation_graph(spark: SparkSession, base: str, out: str) -> None:
    """Write nodes (with 0/1 word vectors of width 1000), edges and dangling citations."""
    t = Tables(spark, base)
    citation_nodes(t.papers, t.cites, word_vector(F.col("words")).alias("x")).write.mode("overwrite").parquet(f"{out}/nodes")
    citation_edges(t.papers, t.cites).write.mode("overwrite").parquet(f"{out}/edges")
    dangling_cites(t.papers, t.cites).write.mode("overwrite").parquet(f"{out}/dangling")


_P_SQL = "select paper_id, coalesce(len(list_distinct(words)), 0) as x, topic, split from papers"
_C_SQL = """select distinct citing, cited from cites
  where citing in (select paper_id from papers) and cited in (select paper_id from papers)"""
_E_SQL = f"select citing as src, cited as dst from ({_C_SQL}) union select cited, citing from ({_C_SQL})"
_EL_SQL = f"{_E_SQL} union select paper_id, paper_id from papers"

BUILD_CITATION_GRAPH_SQL = f"""
with p as ({_P_SQL}),
cls as (select topic, (row_number() over (order by topic) - 1)::int as y from (select distinct topic from papers where topic is not null)),
deg as (select src, count(*) as d from ({_E_SQL}) group by src)
select p.paper_id, cls.y, p.split, p.x::int as n_words, coalesce(deg.d, 0) as out_degree
from p left join cls using (topic) left join deg on deg.src = p.paper_id
"""


def gcn_graph(papers: DataFrame, cites: DataFrame) -> DataFrame:
    """Stored edges plus one self-loop per paper, with symmetric normalised weights."""
    edges = G.with_self_loops(citation_edges(papers, cites), papers, "paper_id")
    return G.gcn_weights(edges)


def gcn_propagate(spark: SparkSession, base: str) -> DataFrame:
    """One normalised propagation of each paper's distinct-word count, with its degree."""
    t = Tables(spark, base)
    w = gcn_graph(t.papers, t.cites)
    x = paper_table(t.papers).select("paper_id", F.col("n_words").cast("double").alias("x"))
    val = G.propagate(w, x, "paper_id", "x", "value")
    deg = w.select(F.col("dst").alias("paper_id"), F.col("d_dst").alias("degree")).distinct()
    return val.join(deg, "paper_id").select("paper_id", "degree", "value")


GCN_PROPAGATE_SQL = f"""
with p as ({_P_SQL}), e as ({_EL_SQL}),
d as (select dst, count(*) as deg from e group by dst)
select e.dst as paper_id, any_value(dd.deg) as degree, sum(px.x / sqrt(dd.deg * ds.deg)) as value
from e join d dd on dd.dst = e.dst join d ds on ds.dst = e.src join p px on px.paper_id = e.src
group by e.dst
"""


def gat_attention(spark: SparkSession, base: str) -> DataFrame:
    """Single-head attention layer with W=1, a_src=1, a_dst=0 over the citation graph."""
    t = Tables(spark, base)
    edges = G.with_self_loops(citation_edges(t.papers, t.cites), t.papers, "paper_id")
    x = paper_table(t.papers).select(F.col("paper_id").alias("src"), F.col("n_words").cast("double").alias("xj"))
    scored = edges.join(x, "src").withColumn("e", G.leaky_relu(F.col("xj"), 0.2))
    att = G.softmax_by_dst(scored, "e", "alpha")
    return att.groupBy(F.col("dst").alias("paper_id")).agg(
        F.sum(F.col("alpha") * F.col("xj")).alias("value"), F.max("alpha").alias("max_alpha")
    )


GAT_ATTENTION_SQL = f"""
with p as ({_P_SQL}), e as ({_EL_SQL}),
s as (select e.src, e.dst, px.x as xj, case when px.x > 0 then px.x else 0.2 * px.x end as sc
      from e join p px on px.paper_id = e.src),
m as (select dst, max(sc) as m from s group by dst)
select s.dst as paper_id, sum(exp(sc - m) * xj) / sum(exp(sc - m)) as value,
       max(exp(sc - m)) / sum(exp(sc - m)) as max_alpha
from s join m using (dst) group by s.dst
"""


def multi_hop_propagation(
    weighted_edges: DataFrame, x0: DataFrame, rounds: int, store: str | None = None
) -> list[DataFrame]:
    """Repeat ``x(t+1) = A_hat x(t)``; each finished round is written under ``store``.

    A rerun with the same ``store`` reads finished rounds back and resumes
    after the last one, and every round starts from a short lineage.
    """
    spark = x0.sparkSession
    results = []
    cur = x0
    for t in range(1, rounds + 1):
        path = f"{store}/round={t}"
        nxt = read_if_written(spark, path) if store else None
        if nxt is None:
            nxt = G.propagate(weighted_edges, cur, "paper_id", "x", "x")
            nxt = rewritten(nxt, path) if store else nxt.checkpoint(eager=True)
        results.append(nxt)
        cur = nxt
    return results


def multi_hop_feature_propagation(spark: SparkSession, base: str, rounds: int = 3) -> DataFrame:
    """Three rounds of normalised propagation of the word count; x1, x2, x3 per paper."""
    t = Tables(spark, base)
    w = gcn_graph(t.papers, t.cites).select("src", "dst", "weight").persist()
    x0 = paper_table(t.papers).select("paper_id", F.col("n_words").cast("double").alias("x"))
    store = content_dir(spark, "multi_hop", [t.papers, t.cites])
    xs = multi_hop_propagation(w, x0, rounds, store)
    out = xs[0].withColumnRenamed("x", "x1")
    for i, x in enumerate(xs[1:], start=2):
        out = out.join(x.withColumnRenamed("x", f"x{i}"), "paper_id")
    return out.select("paper_id", *[f"x{i}" for i in range(1, rounds + 1)])


MULTI_HOP_FEATURE_PROPAGATION_SQL = f"""
with p as ({_P_SQL}), e as ({_EL_SQL}),
d as (select dst, count(*) as deg from e group by dst),
w as (select e.src, e.dst, 1.0 / sqrt(a.deg * b.deg) as w from e join d a on a.dst = e.dst join d b on b.dst = e.src),
x1 as (select w.dst as paper_id, sum(w.w * p.x) as x from w join p on p.paper_id = w.src group by w.dst),
x2 as (select w.dst as paper_id, sum(w.w * x1.x) as x from w join x1 on x1.paper_id = w.src group by w.dst),
x3 as (select w.dst as paper_id, sum(w.w * x2.x) as x from w join x2 on x2.paper_id = w.src group by w.dst)
select x1.paper_id, x1.x as x1, x2.x as x2, x3.x as x3 from x1 join x2 using (paper_id) join x3 using (paper_id)
"""


def normalized_word_features(papers: DataFrame) -> DataFrame:
    """Sparse ``(paper_id, word, value)``: 0/1 word vectors shifted by the global minimum, rows divided by max(sum, 1).

    The minimum entry is 0 unless every paper holds all 1000 words; it is
    found with one aggregate.  Only non-zero entries are returned.
    """
    words = F.filter(distinct_words(F.col("words")), lambda w: (w >= 0) & (w < N_WORDS))
    rows = papers.select("paper_id", words.alias("ws"))
    m = rows.agg(F.min(F.when(F.size("ws") == N_WORDS, F.lit(1)).otherwise(F.lit(0))).alias("m")).first()["m"] or 0
    denom = F.greatest(F.size("ws") - F.lit(N_WORDS * m), F.lit(1))
    out = rows.select("paper_id", F.explode("ws").alias("word"), (F.lit(1.0 - m) / denom).alias("value"))
    return out.where(F.col("value") != 0).select("paper_id", F.col("word").cast("int"), "value")


def normalize_paper_features(spark: SparkSession, base: str) -> DataFrame:
    """Row-normalised paper word features after shifting by the global minimum (sparse)."""
    return normalized_word_features(Tables(spark, base).papers)


NORMALIZE_PAPER_FEATURES_SQL = """
with w as (select paper_id, coalesce(list_distinct(list_filter(words, lambda x: x between 0 and 999)), []) as ws from papers),
m as (select coalesce(min(case when len(ws) = 1000 then 1 else 0 end), 0) as m from w)
select paper_id, word::int as word, value from (
  select paper_id, unnest(ws) as word, (1.0 - m) / greatest(len(ws) - 1000 * m, 1) as value from w, m)
where value <> 0
"""


def edge_softmax_citations(spark: SparkSession, base: str) -> DataFrame:
    """Softmax over each paper's incoming citations of the citing paper's word count / 10."""
    t = Tables(spark, base)
    e = known_cites(t.papers, t.cites).select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
    x = paper_table(t.papers).select(F.col("paper_id").alias("src"), (F.col("n_words") / 10.0).alias("score"))
    att = G.softmax_by_dst(e.join(x, "src"), "score", "weight")
    return att.select(F.col("src").alias("citing"), F.col("dst").alias("cited"), "weight")


EDGE_SOFTMAX_CITATIONS_SQL = f"""
with p as ({_P_SQL}), c as ({_C_SQL}),
s as (select c.citing, c.cited, p.x / 10.0 as sc from c join p on p.paper_id = c.citing),
m as (select cited, max(sc) as m from s group by cited)
select citing, cited, exp(sc - m) / sum(exp(sc - m)) over (partition by cited) as weight from s join m using (cited)
"""


# ---------------------------------------------------------------- neighbour votes


def neighbour_pairs(papers: DataFrame, cites: DataFrame) -> DataFrame:
    """Distinct (paper, neighbour) over citations in either direction, self excluded."""
    e = citation_edges(papers, cites)
    return e.where(F.col("src") != F.col("dst")).select(F.col("src").alias("paper_id"), F.col("dst").alias("nbr"))


def neighbour_topic_counts(papers: DataFrame, cites: DataFrame) -> DataFrame:
    """``(paper_id, topic, k)``: neighbours of each paper holding each non-null topic."""
    topics = papers.where(F.col("topic").isNotNull()).select(F.col("paper_id").alias("nbr"), "topic")
    return neighbour_pairs(papers, cites).join(topics, "nbr").groupBy("paper_id", "topic").agg(F.count(F.lit(1)).alias("k"))


def _splits_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def neighbor_vote_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per split: accuracy of the majority topic among citation neighbours (ties to first topic)."""
    t = Tables(spark, base)
    votes = neighbour_topic_counts(t.papers, t.cites)
    pred = votes.groupBy("paper_id").agg(F.min(F.struct((-F.col("k")).alias("nk"), F.col("topic"))).alias("_b")).select(
        "paper_id", F.col("_b.topic").alias("pred")
    )
    labelled = t.papers.where(F.col("topic").isNotNull() & F.col("split").isin(*SPLITS)).join(pred, "paper_id", "left")
    agg = labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred") == F.col("topic")).alias("correct")
    )
    out = _splits_frame(spark).join(agg, "split", "left")
    n, c = F.coalesce("n", F.lit(0)), F.coalesce("correct", F.lit(0))
    return out.select(
        "split", n.cast("long").alias("n"), c.cast("long").alias("correct"),
        F.when(n > 0, c / n).otherwise(F.lit(0.0)).alias("accuracy"),
    )


_NB_SQL = f"select src as paper_id, dst as nbr from ({_E_SQL}) where src <> dst"
_VOTES_SQL = f"""select nb.paper_id, p.topic, count(*) as k from ({_NB_SQL}) nb join papers p on p.paper_id = nb.nbr
  where p.topic is not null group by nb.paper_id, p.topic"""

NEIGHBOR_VOTE_ACCURACY_SQL = f"""
with v as ({_VOTES_SQL}),
pred as (select paper_id, topic as pred from (
   select *, row_number() over (partition by paper_id order by k desc, topic) as rn from v) where rn = 1),
l as (select p.split, p.topic, pred.pred from papers p left join pred using (paper_id)
      where p.topic is not null and p.split in ('train', 'val', 'test')),
s as (select * from (values ('train'), ('val'), ('test')) t(split))
select s.split, count(l.split) as n, count(case when l.pred = l.topic then 1 end) as correct,
       case when count(l.split) > 0 then count(case when l.pred = l.topic then 1 end) / count(l.split) else 0.0 end as accuracy
from s left join l using (split) group by s.split
"""


def neighbor_vote_cross_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Per split: mean and class-weighted cross-entropy of neighbour topic counts as logits."""
    t = Tables(spark, base)
    votes = neighbour_topic_counts(t.papers, t.cites)
    n_classes = t.papers.where(F.col("topic").isNotNull()).select("topic").distinct().count()
    per = votes.groupBy("paper_id").agg(F.max("k").alias("m"), F.count(F.lit(1)).alias("nv"))
    sums = votes.join(per, "paper_id").groupBy("paper_id", "m", "nv").agg(F.sum(F.exp(F.col("k") - F.col("m"))).alias("se"))
    labelled = t.papers.where(F.col("topic").isNotNull() & F.col("split").isin(*SPLITS)).select("paper_id", "split", "topic")
    own = votes.select("paper_id", "topic", F.col("k").alias("zy"))
    w = class_weights(t.papers, "topic").select("topic", F.col("weight").alias("w"))
    rows = labelled.join(sums, "paper_id", "left").join(own, ["paper_id", "topic"], "left").join(F.broadcast(w), "topic")
    m = F.coalesce("m", F.lit(0)).cast("double")
    rest = (F.lit(n_classes) - F.coalesce("nv", F.lit(0))).cast("double") * F.exp(-m)
    lse = m + F.log(F.coalesce("se", F.lit(0.0)) + rest)
    rows = rows.withColumn("loss", lse - F.coalesce("zy", F.lit(0)).cast("double"))
    agg = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("loss").alias("loss"),
        (F.sum(F.col("w") * F.col("loss")) / F.sum("w")).alias("weighted_loss"),
    )
    out = _splits_frame(spark).join(agg, "split", "left")
    return out.select("split", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "loss", "weighted_loss")


NEIGHBOR_VOTE_CROSS_ENTROPY_SQL = f"""
with v as ({_VOTES_SQL}),
nc as (select count(distinct topic) as c from papers where topic is not null),
per as (select paper_id, max(k) as m, count(*) as nv from v group by paper_id),
se as (select v.paper_id, any_value(per.m) as m, any_value(per.nv) as nv, sum(exp(v.k - per.m)) as se
       from v join per using (paper_id) group by v.paper_id),
cw as (select topic, (1.0 / count(*)) / sum(1.0 / count(*)) over () as w from papers where topic is not null group by topic),
l as (select p.paper_id, p.split, p.topic, cw.w,
             coalesce(se.m, 0) + ln(coalesce(se.se, 0) + ((select c from nc) - coalesce(se.nv, 0)) * exp(-coalesce(se.m, 0)))
             - coalesce(v.k, 0) as loss
      from papers p join cw using (topic) left join se using (paper_id)
      left join v on v.paper_id = p.paper_id and v.topic = p.topic
      where p.topic is not null and p.split in ('train', 'val', 'test')),
s as (select * from (values ('train'), ('val'), ('test')) t(split))
select s.split, count(l.split) as n, avg(l.loss) as loss, sum(l.w * l.loss) / sum(l.w) as weighted_loss
from s left join l using (split) group by s.split
"""


# ---------------------------------------------------------------- subgraphs and samples


def induced_training_subgraph(spark: SparkSession, base: str) -> DataFrame:
    """Citations whose two ends are training papers, with their row counts."""
    t = Tables(spark, base)
    keep = t.papers.where(F.col("split") == "train").select("paper_id")
    c = t.cites.join(keep.withColumnRenamed("paper_id", "citing"), "citing", "left_semi").join(
        keep.withColumnRenamed("paper_id", "cited"), "cited", "left_semi"
    )
    return c.groupBy("citing", "cited").agg(F.count(F.lit(1)).alias("n"))


INDUCED_TRAINING_SUBGRAPH_SQL = """
select citing, cited, count(*) as n from cites
where citing in (select paper_id from papers where split = 'train')
  and cited in (select paper_id from papers where split = 'train')
group by citing, cited
"""


def sample_in_edges(edges: DataFrame, targets: DataFrame, fanout: int, seed: int) -> DataFrame:
    """For each target, its in-edges with the ``fanout`` smallest seeded hashes (ties by src).

    The per-target limit is a ranked window with a row limit, which Spark
    applies per partition before the shuffle, so a hub target ships at most
    ``fanout`` rows from each map task.
    """
    from pyspark.sql import Window

    e = edges.join(targets.select(F.col("node").alias("dst")), "dst", "left_semi")
    e = e.withColumn("_h", h(seed, "nbr", F.col("src"), F.col("dst")))
    w = Window.partitionBy("dst").orderBy("_h", "src")
    return e.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= fanout).select("src", "dst")


def sample_citation_neighbors(spark: SparkSession, base: str, fanout: int = 30, seed: int = 42) -> DataFrame:
    """Two-hop sampled neighbourhood of test papers, at most ``fanout`` in-edges per node per hop."""
    t = Tables(spark, base)
    edges = citation_edges(t.papers, t.cites).persist()
    seeds = t.papers.where(F.col("split") == "test").select(F.col("paper_id").alias("node"))
    hop1 = sample_in_edges(edges, seeds, fanout, seed).persist()
    frontier = hop1.select(F.col("src").alias("node")).distinct().join(seeds, "node", "left_anti")
    hop2 = sample_in_edges(edges, frontier, fanout, seed)
    both = hop1.withColumn("hop", F.lit(1)).unionByName(hop2.withColumn("hop", F.lit(2)))
    return both.groupBy("src", "dst").agg(F.min("hop").cast("int").alias("hop"))


SAMPLE_CITATION_NEIGHBORS_SQL = f"""
with e as ({_E_SQL}),
seeds as (select paper_id from papers where split = 'test'),
h1 as (select src, dst from (select e.*, row_number() over (partition by dst
          order by ('0x' || substr(md5('42:nbr:' || src || ':' || dst), 1, 15))::bigint, src) as rn
       from e where dst in (select paper_id from seeds)) where rn <= 30),
f2 as (select distinct src as node from h1 where src not in (select paper_id from seeds)),
h2 as (select src, dst from (select e.*, row_number() over (partition by dst
          order by ('0x' || substr(md5('42:nbr:' || src || ':' || dst), 1, 15))::bigint, src) as rn
       from e where dst in (select node from f2)) where rn <= 30)
select src, dst, min(hop)::int as hop from (select src, dst, 1 as hop from h1 union all select src, dst, 2 from h2)
group by src, dst
"""


def citation_link_pairs(papers: DataFrame, cites: DataFrame) -> DataFrame:
    """Canonical undirected pairs ``a < b`` of citing papers, with citation counts."""
    ids = papers.select("paper_id")
    c = (
        cites.join(ids.withColumnRenamed("paper_id", "citing"), "citing", "left_semi")
        .join(ids.withColumnRenamed("paper_id", "cited"), "cited", "left_semi")
        .where(F.col("citing") != F.col("cited"))
    )
    return c.groupBy(F.least("citing", "cited").alias("a"), F.greatest("citing", "cited").alias("b")).agg(
        F.count(F.lit(1)).alias("n_cites")
    )


def build_citation_link_graph(spark: SparkSession, base: str) -> DataFrame:
    """Undirected link graph of citations: one canonical pair per linked paper pair."""
    t = Tables(spark, base)
    return citation_link_pairs(t.papers, t.cites)


def write_citation_link_graph(spark: SparkSession, base: str, out: str) -> None:
    t = Tables(spark, base)
    pairs = rewritten(citation_link_pairs(t.papers, t.cites), f"{out}/links")
    nodes = pairs.select(F.col("a").alias("paper_id")).unionByName(pairs.select(F.col("b").alias("paper_id"))).distinct()
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")


BUILD_CITATION_LINK_GRAPH_SQL = """
select least(citing, cited) as a, greatest(citing, cited) as b, count(*) as n_cites from cites
where citing in (select paper_id from papers) and cited in (select paper_id from papers) and citing <> cited
group by 1, 2
"""
