"""Non-links are drawn without repeats until none is left."""

from __future__ import annotations

import pytest
from nodeforge.plans import ratings

# made-up users: one who rated all films, one who lacks a single film, and two with gaps
FILMS = 12
RATED = {1: range(12), 2: [i for i in range(12) if i != 5], 3: [0, 1, 4], 7: [11]}


def test_shortfall_is_what_the_splits_lack(spark):
    films = spark.createDataFrame([(i,) for i in [*range(FILMS), 3, None]], "film_id long")
    pairs = spark.createDataFrame([(u, i) for u in (1, 2, 3) for i in RATED[u]], "user_id long, film_id long")
    parts = ratings.link_split(pairs, films)
    sizes = {(r.split, r.label): r["count"] for r in parts["pairs"].groupBy("split", "label").count().collect()}
    for split in ("train", "val", "test"):
        assert sizes.get((split, 0), 0) == sizes[split, 1] - parts["shortfall"][split]
    assert sum(parts["shortfall"].values()) == 26 - 10
