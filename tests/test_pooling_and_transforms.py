"""Pooling, per-graph transforms and caller-supplied link losses against direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from nodeforge.plans import collection, pooling, ratings

# a made-up collection: graph 1 has a repeated edge, a missing reverse edge and one node without attributes;
# graph 2 has a single node; one edge points at a node of another graph
NODES = [(1, 10, 0, [1.0, 0.5, 0.0, 2.0]), (1, 11, 1, [0.0, 1.0, 1.0, 0.0]), (1, 12, 1, None),
         (1, 13, 2, [0.5, 0.5, 0.5, 0.5]), (2, 20, 3, [1.0, 2.0, 3.0])]
EDGES = [(10, 11), (11, 10), (10, 11), (11, 12), (12, 11), (12, 13), (13, 10), (10, 13), (13, 20)]


def _frames(spark):
    nodes = spark.createDataFrame(NODES, "graph_id long, node_id long, node_label int, attrs array<float>")
    edges = spark.createDataFrame(EDGES, "src long, dst long")
    return nodes, edges


def _dense_pooling(w):
    out_fit, out_links = {}, {}
    for gid in (1, 2):
        ids = [n for g, n, _, _ in NODES if g == gid]
        pos = {n: i for i, n in enumerate(ids)}
        x = np.zeros((len(ids), pooling.WIDTH))
        for g, n, lab, attrs in NODES:
            if g == gid:
                x[pos[n], :4] = ([*(attrs or []), 0, 0, 0, 0])[:4]
                x[pos[n], 4 + lab] = 1.0
        a = np.eye(len(ids))
        for s, d in EDGES:
            if s in pos and d in pos:
                a[pos[d], pos[s]] = 1.0
        width = pooling.WIDTH
        S = np.zeros((len(ids), len(ids)))
        xc = np.zeros_like(x)
        for i in range(len(ids)):
            mem = np.nonzero(a[i])[0]
            mq = x[mem].max(axis=0) @ w["Wq"] + w["bq"]
            e = np.array([mq @ w["att"][:width] + x[j] @ w["att"][width:] + w["b_att"][0] for j in mem])
            e = np.where(e > 0, e, 0.2 * e)
            sc = np.exp(e - e.max()) / np.exp(e - e.max()).sum()
            S[mem, i] = sc
            xc[i] = sc @ x[mem]
        fa, fb, fc = xc @ w["w1"] + w["b1"][0], xc @ w["w2"], xc @ w["w3"] + w["b3"][0]
        fit = np.array([sum(fa[j] - fb[i] for j in np.nonzero(a[i])[0]) + fc[i] for i in range(len(ids))])
        fit = 1.0 / (1.0 + np.exp(-fit))
        order = sorted(range(len(ids)), key=lambda i: (-fit[i], ids[i]))
        keep = set(order[: math.ceil(0.5 * len(ids))])
        for i, n in enumerate(ids):
            out_fit[(gid, n)] = (fit[i], i in keep)
        kept = sorted(keep)
        A = S[:, kept].T @ a.T @ S[:, kept]
        for p, ci in enumerate(kept):
            for q, cj in enumerate(kept):
                if ci != cj and A[p, q] != 0:
                    out_links[(gid, ids[ci], ids[cj])] = A[p, q]
    return out_fit, out_links


def test_fitness_and_coarsening_match_dense_computation(spark):
    nodes, edges = _frames(spark)
    w = pooling.pooling_weights()
    fit, _ = pooling.fitness(nodes, edges, w)
    got_fit = {(r["graph_id"], r["node_id"]): (r["fitness"], r["kept"]) for r in fit.collect()}
    _, links = pooling.coarsen(nodes, edges, w)
    got_links = {(r["graph_id"], r["src_cluster"], r["dst_cluster"]): r["weight"] for r in links.collect()}
    want_fit, want_links = _dense_pooling(w)
    assert got_fit.keys() == want_fit.keys()
    for k, (f, kept) in want_fit.items():
        assert got_fit[k][0] == pytest.approx(f, abs=1e-9)
        assert got_fit[k][1] == kept
    assert got_links.keys() == want_links.keys()
    for k, v in want_links.items():
        assert got_links[k] == pytest.approx(v, abs=1e-9)


def test_map_graph_records_applies_transform_per_graph(spark):
    recs = spark.createDataFrame(
        [(1, 0, 3, [1.0, 3.0, 0.0, 0.0, 2.0, 2.0], [0, 1, 0], [1, 2, 1]), (2, 1, 0, [], [], [])],
        "graph_id long, y int, n_nodes int, x array<double>, src array<int>, dst array<int>")
    out = {r["graph_id"]: r for r in collection.map_graph_records(recs, collection.normalize_and_undirect).collect()}
    assert out[1]["x"] == pytest.approx([0.25, 0.75, 0.0, 0.0, 0.5, 0.5])
    assert sorted(zip(out[1]["src"], out[1]["dst"])) == [(0, 1), (1, 0), (1, 2), (2, 1)]
    assert out[2]["n_nodes"] == 0 and out[2]["src"] == []


def test_link_loss_equals_direct_mean(spark):
    pairs = spark.createDataFrame([("a", 1, 10, 1), ("a", 1, 11, 0), ("b", 2, 10, 1), ("b", 3, 10, 0)],
                                  "split string, user_id long, film_id long, label int")
    left = spark.createDataFrame([(1, [1.0, -2.0]), (2, [30.0, 1.0])], "user_id long, vec array<double>")
    right = spark.createDataFrame([(10, [0.5, 0.5]), (11, [-1.0, 2.0])], "film_id long, vec array<double>")
    got = {r["split"]: (r["n"], r["loss"]) for r in
           ratings.link_loss(pairs, left, right, ratings.dot_decoder, ratings.bce_with_logits_loss).collect()}

    def bce(s, y):
        p = 1 / (1 + math.exp(-s))
        return -(y * math.log(p) + (1 - y) * math.log(1 - p)) if 0 < p < 1 else max(s, 0) - s * y

    a = [bce(1 * 0.5 - 2 * 0.5, 1), bce(-1 - 4, 0)]
    assert got["a"] == (2, pytest.approx(sum(a) / 2))
    # user 3 has no vector, so its pair is not scored
    assert got["b"] == (1, pytest.approx(bce(15.5, 1), abs=1e-9))
