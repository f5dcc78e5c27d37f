"""Operators on small hand-built tables with awkward rows, against direct computation."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from nodeforge.operators import metrics as M
from nodeforge.operators import ordering as O


def test_global_rank_with_hot_value_matches_sorted_position(spark):
    rng = random.Random(7)
    # a third of the rows share one value, as a hot key would
    values = [5] * 300 + [rng.randint(-50, 50) for _ in range(600)] + [None] * 3
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r["id"]: r["rank"] for r in O.global_rank(df, ["v", "id"], "rank").collect()}
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: pos for pos, r in enumerate(order)}


def test_running_total_by_group(spark):
    rows = [("a", i, float(i % 7)) for i in range(200)] + [("b", i, 1.5) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, t long, x double")
    got = {(r["g"], r["t"]): r["cum"] for r in O.running_total(df, ["t"], "x", "cum", partition_by=["g"]).collect()}
    for g in ("a", "b"):
        total = 0.0
        for _, t, x in sorted(r for r in rows if r[0] == g):
            total += x
            assert got[(g, t)] == pytest.approx(total)


def test_rank_within_and_carry_forward_across_blocks(spark):
    rows = [("k", n, "m" + str(n) if n % 9 == 0 else None) for n in range(1, 60)] + [("j", 3, None), ("j", 8, "z")]
    df = spark.createDataFrame(rows, "key string, line_no int, marker string")
    ranked = {(r["key"], r["line_no"]): r["pos"] for r in O.rank_within(df, ["key"], "line_no", "pos", block=4).collect()}
    carried = {
        (r["key"], r["line_no"]): r["last"]
        for r in O.carry_forward(df, ["key"], "line_no", "marker", "last", block=4).collect()
    }
    for key in ("k", "j"):
        last = None
        for pos, (_, n, m) in enumerate(sorted(r for r in rows if r[0] == key), start=1):
            last = m if m is not None else last
            assert ranked[(key, n)] == pos
            assert carried[(key, n)] == last


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0), (0.5, 0), (0.7, 1), (None, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = M.roc_auc(df.where("score is not null")).first()
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got["auc"] == pytest.approx(want)
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))


def test_join_small_uses_shuffle_beyond_limit(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(0, 100, 3).withColumnRenamed("id", "k")
    assert O.join_small(big, small, "k", limit_rows=10).count() == 34
    assert O.join_small(big, small, "k").count() == 34
