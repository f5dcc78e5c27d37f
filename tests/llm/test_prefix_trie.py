import hashlib
import random
import re

import numpy as np
import pytest

from nodeforge.llm.prefix_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, position int, role string, text string, depth int, key string, shard int, n_convs int"


def brute_force(conversations):
    """Every node from the conversations that begin with it."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        rows.append((
            min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(q[:-1] == p for q in nodes if q) for p in below),
            sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def table(spark, conversations):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None) for c, turns in conversations.items() if not turns or c % 3 == 0]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([(*r, 5, "x", 3, 1) for r in rows], SCHEMA)


def made_up_conversations(seed, n):
    """Conversations of few different turns, so that many openings are shared."""
    rng = random.Random(seed)
    turns = [(rng.choice(["user", "assistant", ""]), " \x0b".join(["ab"] * rng.randint(0, 5))) for _ in range(6)]
    found = {}
    for c in range(n):
        found[c * 1000 - 5000] = [rng.choice(turns[: 1 + k % 4]) for k in range(rng.choice([0, 1, 2, 3, 5, 8]))]
    found[77] = [("user", f"long {k}") for k in range(60)]
    found |= {100_000 + k: [("user", "same"), ("assistant", "same")] for k in range(50)}
    found[300_000] = [("user", "same")]
    return found


@pytest.mark.parametrize("shard_turns", [5, 40, 100_000])
def test_nodes_equal_those_of_all_prefixes(spark, shard_turns):
    conversations = made_up_conversations(shard_turns, 60)
    rows = prefix_nodes(table(spark, conversations), shard_turns).collect()
    assert sorted(map(tuple, rows), key=str) == brute_force(conversations)


def test_only_conversations_without_turns(spark):
    assert list(map(tuple, prefix_nodes(table(spark, {4: [], 2: []})).collect())) == brute_force({4: [], 2: []})


def test_missing_values_and_empty_tables(spark):
    rows = [(1, 0, None, "a"), (2, 0, "", "a"), (None, 0, "user", "a"), (1, 1, "user", None), (2, 1, "user", "")]
    nodes = prefix_nodes(spark.createDataFrame(rows, "conv_id long, position int, role string, text string"))
    assert [(r.conv_id, r.n_convs) for r in nodes.collect()] == [(1, 2)] * 3
    assert prefix_nodes(table(spark, {1: []}).where("false")).isEmpty()


def test_double_array_finds_what_was_added():
    rng = np.random.default_rng(3)
    trie, parents, children = DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(4):
        pairs = np.unique(np.stack([rng.choice(parents, 3000), rng.integers(0, 50_000, 3000) ** 2 // 50_000]), axis=1)
        trie.add(*pairs)
        parents = trie.step(*pairs)
        children |= zip(map(tuple, pairs.T.tolist()), parents.tolist(), strict=True)
    places = list(children.values())
    assert min(places) > 0 and len(set(places)) == len(places)
    for (parent, code), place in children.items():
        assert trie.step(np.array([parent]), np.array([code]))[0] == place
    absent = [(p, c) for p in parents[:50].tolist() + [0] for c in range(0, 50_000, 997) if (p, c) not in children]
    assert (trie.step(*np.array(absent).T) == -1).all()
