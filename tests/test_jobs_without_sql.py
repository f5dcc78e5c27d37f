"""Jobs whose result is random-but-repeatable or approximate, checked by brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from nodeforge.plans import ratings


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _known_pairs(base):
    r = pd.read_parquet(os.path.join(base, "ratings.parquet"), columns=["user_id", "film_id"])
    f = pd.read_parquet(os.path.join(base, "films.parquet"), columns=["film_id"])
    return r[r.film_id.isin(f.film_id)].drop_duplicates(), f


def test_split_rating_links_sizes_and_negatives(spark, base):
    pairs, films = _known_pairs(base)
    got = ratings.split_rating_links(spark, base).toPandas()
    pos = got[got.label == 1]
    # every link lands in exactly one split
    assert len(pos) == len(pairs)
    assert not pos.duplicated(["user_id", "film_id"]).any()
    n = len(pairs)
    sizes = pos.split.value_counts().to_dict()
    assert sizes.get("val", 0) == int(n * 0.1)
    assert sizes.get("test", 0) == int(n * 0.2)
    # negatives are real films that the user never rated, one per positive when possible
    neg = got[got.label == 0]
    linked = set(map(tuple, pairs[["user_id", "film_id"]].to_numpy()))
    assert all((u, f) not in linked for u, f in zip(neg.user_id, neg.film_id))
    assert set(neg.film_id) <= set(films.film_id)
    for split, count in neg.split.value_counts().items():
        assert count <= sizes[split]
    # repeatable
    again = ratings.split_rating_links(spark, base).toPandas()
    key = ["split", "user_id", "film_id", "label"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True))


def _brute_auc(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_held_out_link_auc_equals_pairwise_count(spark, base):
    from nodeforge.plans.ratings import film_tag_rows, known_pairs, link_split, profile_scores
    from nodeforge.sources.tables import Tables

    t = Tables(spark, base)
    parts = link_split(known_pairs(t.ratings, t.films), t.films)
    scored = profile_scores(parts["pairs"], parts["messages"], film_tag_rows(t.films)).toPandas()
    got = ratings.held_out_link_auc(spark, base).toPandas().set_index("split")
    for split, g in scored.groupby("split"):
        want = _brute_auc(g.score.to_numpy(), g.label.to_numpy())
        assert got.loc[split, "auc"] == pytest.approx(want, abs=1e-9)


def test_init_node_embeddings_are_repeatable_standard_normal(spark, base):
    a = ratings.init_node_embeddings(spark, base).toPandas()
    b = ratings.init_node_embeddings(spark, base).toPandas()
    pairs = pd.read_parquet(os.path.join(base, "ratings.parquet"), columns=["user_id"])
    films = pd.read_parquet(os.path.join(base, "films.parquet"), columns=["film_id"])
    assert len(a) == pairs.user_id.nunique() + len(films)
    assert not a.duplicated(["ntype", "id"]).any()
    key = ["ntype", "id"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    m = np.stack(a.embedding.to_numpy())
    assert m.shape[1] == 64
    np.testing.assert_array_equal(m, np.stack(b.embedding.to_numpy()))
    assert abs(m.mean()) < 0.05
    assert abs(m.std() - 1.0) < 0.05


def test_approx_film_reach_close_to_exact(spark, base):
    r = pd.read_parquet(os.path.join(base, "ratings.parquet"), columns=["user_id", "film_id"])
    exact = r.groupby("film_id").user_id.nunique()
    rows = r.groupby("film_id").size()
    got = ratings.approx_film_reach(spark, base).toPandas().set_index("film_id")
    assert set(got.index) == set(exact.index)
    assert (got.n_rows == rows.loc[got.index]).all()
    rel = (got.reach - exact.loc[got.index]).abs() / exact.loc[got.index]
    # lg_k = 14 gives a standard error under 1 percent; small counts are exact
    assert rel.max() < 0.05


def test_link_loss_never_broadcasts_vectors(spark):
    from nodeforge.plans.ratings import bce_with_logits_loss, dot_decoder, link_loss

    vectors = spark.range(20).withColumn("vec", F.array(F.lit(1.0), F.lit(2.0)))
    pairs = spark.range(20).selectExpr("id as user_id", "19 - id as film_id", "1 as label", "'train' as split")
    sides = vectors.withColumnRenamed("id", "user_id"), vectors.withColumnRenamed("id", "film_id")
    loss = link_loss(pairs, *sides, dot_decoder, bce_with_logits_loss)
    assert loss.first()["n"] == 20
    assert "BroadcastExchange" not in loss._jdf.queryExecution().toString()


def test_word_vectors_have_a_one_at_each_word(spark):
    from nodeforge.plans.citations import N_WORDS, word_vector

    words = [None, [], [0], [999], [5, 3, 5, None, 4], [-1, 1000, 7], list(range(1000))]
    rows = spark.createDataFrame([(w,) for w in words], "words array<int>").select("words", word_vector(F.col("words")).alias("x"))
    for r in rows.collect():
        assert r.x == [float(k in (r.words or [])) for k in range(N_WORDS)]
    # words must not be read again for each of the places
    assert "array_contains" not in rows._jdf.queryExecution().toString()


def test_contact_graphs_read_the_atoms_once(spark, tmp_path):
    from nodeforge.plans.structures import residue_graphs
    from nodeforge.sources.tables import SCHEMAS

    line = "ATOM      {0}  CA  ALA A   {0}       {0}.000   2.000   3.000  1.00  0.00           C"
    lines = [("pdb/x.pdb", i, line.format(i)) for i in (1, 2, 3)]
    spark.createDataFrame(lines, SCHEMAS["structure_lines"]).write.parquet(str(tmp_path / "structure_lines.parquet"))
    parts = residue_graphs(spark, str(tmp_path))
    assert (parts["nodes"].count(), parts["edges"].count()) == (3, 6)
    for name in ("nodes", "edges"):
        assert "InMemoryTableScan" in parts[name]._jdf.queryExecution().executedPlan().toString()
