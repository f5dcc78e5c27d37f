"""A trie of all conversations: which openings they share, and what sharing them saves.

Conversations that are equal become one sequence of turns with a count.  The
sequences are sorted and cut into shards, so each shard holds neighbours in
the trie.  A shard numbers its different turns densely and packs its part of
the trie into a double array: the child of node ``s`` by turn ``c`` lies at
``BASE[s] + c``, and ``CHECK`` there holds ``s``.  Following the sequences
through these arrays gives every node's counts.

Only the nodes on the first and the last path of a shard can belong to other
shards too.  Their counts are added up over all shards.  For that, a shard
also gets the last sequence before it, whose nodes are counted already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodeforge.llm.storage import bound_batches, stored
from nodeforge.operators.ordering import join_small

#: Turns that one shard holds on average.
SHARD_TURNS = 100_000
#: Ids of equal conversations are first joined in runs of 2**ID_BITS possible values.
ID_BITS = 12
#: Characters that stand for a turn: the digest of role and text, and the number of words.
_DIGEST, _WORDS = 32, 8
_TURN = _DIGEST + _WORDS
_FREE, _ROOT = -1, -2
_WINDOW = 4096

_SEQUENCE = "path string, n long, least long, ends string"
_NODE = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """A trie over small numbers in two arrays; node 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(_WINDOW, np.int64)
        self.check = np.full(_WINDOW, _FREE, np.int64)
        self.check[0] = _ROOT
        self._full = 1  # all places below are taken
        self._sparse = 1  # where the search for several places at once starts

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE, np.int64)])

    def _next_free(self, n: int) -> np.ndarray:
        """The first ``n`` free places."""
        span = n + _WINDOW
        while True:
            self._reserve(self._full + span)
            free = np.flatnonzero(self.check[self._full : self._full + span] == _FREE)
            if len(free) >= n:
                places = self._full + free[:n]
                self._full = int(places[-1]) + 1
                return places
            span *= 2

    def _fit(self, codes: np.ndarray) -> int:
        """A base at which the places of all ``codes``, in ascending order, are free."""
        first = self._sparse
        while True:
            self._reserve(first + int(codes[-1] - codes[0]) + _WINDOW)
            free = np.ones(_WINDOW, bool)
            for shift in codes - codes[0]:
                free &= self.check[first + shift : first + shift + _WINDOW] == _FREE
                if not free.any():
                    break
            else:
                self._sparse = first
                return first + int(free.argmax()) - int(codes[0])
            first += _WINDOW

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give each parent its children: different pairs, sorted, and all children of a parent at once."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            mine = codes[start : start + size]
            base = self._fit(mine)
            self.base[parents[start]] = base
            self.check[base + mine] = parents[start]
        single = starts[sizes == 1]
        if len(single):
            places = self._next_free(len(single))
            self.base[parents[single]] = places - codes[single]
            self.check[places] = parents[single]

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node by a code; -1 where there is none."""
        places = self.base[nodes] + codes
        inside = (places > 0) & (places < len(self.check))
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes), places, -1)


def _keys(path: str) -> list[bytes]:
    """A digest of each prefix of a sequence, the empty one first."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for k in range(0, len(path), _TURN):
        digest.update(path[k : k + _TURN].encode())
        keys.append(digest.digest())
    return keys


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard.

    ``rows`` are different sequences; one with ``n`` = 0 is the last sequence
    of the shard before.  Its nodes have been counted there, so here they add
    only what the other sequences bring.
    """
    paths, ends = rows.column("path").to_pylist(), rows.column("ends").to_pylist()
    n = rows.column("n").to_numpy()
    least = rows.column("least").fill_null(np.iinfo(np.int64).max).to_numpy()
    lengths = np.array([len(p) // _TURN for p in paths])
    text = "".join(paths).encode()
    turns = np.frombuffer(text, f"S{_TURN}") if text else np.zeros(0, f"S{_TURN}")

    # by depth; turns are numbered as they appear, so siblings mostly have neighbouring numbers
    owner = np.repeat(np.arange(len(paths)), lengths)
    level = np.arange(len(turns)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(level, kind="stable")
    owner, level = owner[order], level[order]
    different, first, codes = np.unique(turns[order], return_index=True, return_inverse=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    codes = number[codes]
    words = np.zeros(len(first), np.int64)
    words[number] = [int(t[_DIGEST:], 16) for t in different.tolist()]

    trie, at, levels = DoubleArray(), np.zeros(len(paths), np.int64), []
    bounds = np.searchsorted(level, np.arange(lengths.max(initial=0) + 1))
    visited = np.zeros(len(codes), np.int64)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        pairs = np.unique(np.stack([at[owner[low:high]], codes[low:high]]), axis=1)
        trie.add(*pairs)
        levels.append(trie.step(*pairs))
        visited[low:high] = at[owner[low:high]] = trie.step(at[owner[low:high]], codes[low:high])

    size = len(trie.check)
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    depth, weight = np.zeros(size, np.int64), np.zeros(size, np.int64)
    np.add.at(members, visited, n[owner])
    np.minimum.at(smallest, visited, least[owner])
    members[0], smallest[0] = n.sum(), least.min()
    depth[visited], weight[visited] = level + 1, words[codes]

    known, before = np.zeros(size, bool), np.flatnonzero(n == 0)
    known[visited[np.isin(owner, before)]] = True
    known[0] = len(before) > 0
    nodes = np.concatenate([[0], *levels]).astype(np.int64)
    parent = np.where(trie.check[nodes] == _ROOT, 0, trie.check[nodes])
    children, inner = np.zeros(size, np.int64), np.zeros(size, bool)
    np.add.at(children, parent[1:], ~known[nodes[1:]])
    inner[parent[1:]] = True
    leaves = (~inner & ~known).astype(np.int64)
    for k in before:  # it was a leaf as long as nothing followed
        leaves[at[k]] -= inner[at[k]]
    saved = (members - ~known) * weight
    for mine in reversed(levels):
        np.add.at(leaves, trie.check[mine], leaves[mine])
        np.add.at(saved, trie.check[mine], saved[mine])

    keys: dict[int, bytes] = {}
    for k in {*before.tolist(), max(range(len(paths)), key=paths.__getitem__)}:
        keys |= zip([0, *visited[owner == k].tolist()], _keys(paths[k]), strict=True)
    ended = {int(at[k]): ends[k] for k in range(len(paths)) if n[k]}
    keep = members[nodes] > 0
    nodes, parent = nodes[keep], parent[keep]
    above = [None if p in keys or v == 0 else int(smallest[p]) for v, p in zip(nodes.tolist(), parent.tolist(), strict=True)]
    return pa.table({
        "key": pa.array([keys.get(v) for v in nodes.tolist()], pa.binary()),
        "parent_key": pa.array([keys.get(p) if v else None for v, p in zip(nodes.tolist(), parent.tolist(), strict=True)], pa.binary()),
        "conv_id": smallest[nodes], "depth": depth[nodes], "parent_conv_id": pa.array(above, pa.int64()),
        "n_convs": members[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": pa.array([ended.get(v) for v in nodes.tolist()], pa.string()),
    })


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence, from rows sorted by sequence and ids; only one digest is open at a time."""
    path, n, least, digest = None, 0, None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    done.append((path, n, least, digest.hexdigest()))
                path, n, least, digest = row["path"], 0, row["least"], hashlib.sha256()
            elif n:
                digest.update(b",")
            digest.update(row["ids"].encode())
            n += row["n"]
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(_TYPES)], _NAMES)
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((path, n, least, digest.hexdigest()), _TYPES, strict=True)], _NAMES)


_NAMES = [c.split()[0] for c in _SEQUENCE.split(", ")]
_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string()]


def _sequences(turns: DataFrame, shard_turns: int) -> DataFrame:
    """The different sequences of turns, sorted and cut into shards."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.concat(F.md5(F.concat(F.md5(role), text)), F.lpad(F.hex(words), _WORDS, "0"))
    place = F.when(F.col("position").isNotNull(), F.struct("position", turn.alias("turn")))
    paths = turns.where("conv_id is not null").select("conv_id", place.alias("place")).groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list("place"))["turn"], "").alias("path")
    )
    runs = stored(paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"), F.min("conv_id").alias("least"),
    ))
    size = runs.agg(F.sum(F.length("path") / _TURN + 1)).first()[0] or 0
    ranged = runs.repartitionByRange(1 + int(size / shard_turns), "path").sortWithinPartitions("path", "run")
    return stored(ranged.mapInArrow(_merge_equal, _SEQUENCE).withColumn("shard", F.spark_partition_id()))


def prefix_nodes(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    ``turns`` needs conv_id, position, role and text.  A conversation's turns
    follow each other by position; turns with equal positions are ordered by
    content.  A row without position is no turn, but tells that the
    conversation exists.  A missing role or text counts as empty, and rows
    without conv_id are left out.  No conversations give no rows.

    A node stands for the conversations that begin with its turns:

    * conv_id: the smallest of them; depth: the number of turns;
    * parent_conv_id: that of the node one turn shorter, null for the root;
    * n_convs, n_children: conversations, and different next turns;
    * n_leaves: nodes without children from here on, itself included;
    * saved_tokens: words that needn't be processed again from here on if each
      shared turn is processed once;
    * ends_sha256: digest of the ids of those that end here, in ascending order.

    A conversation is held in one row of 40 characters per turn.  The ids of
    equal conversations pass through one task as a stream, since a digest is
    computed in order.
    """
    bound_batches(turns.sparkSession)
    sequences = _sequences(turns, shard_turns)
    # one row per shard
    last = sequences.groupBy("shard").agg(F.max("path").alias("path"))
    before = last.select(
        "path", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("least"), F.lit(None).cast("string").alias("ends"),
        F.lead("shard").over(Window.orderBy("shard")).alias("shard"),
    ).where("shard is not null")
    nodes = stored(sequences.unionByName(before).groupBy("shard").applyInArrow(_shard_nodes, _NODE))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = stored(nodes.where("key is not null").groupBy("key", "depth").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *sums, F.max("ends_sha256").alias("ends_sha256"),
    ))
    nodes = nodes.where("key is null").unionByName(upper)
    below = join_small(
        nodes.where("parent_key is not null").drop("parent_conv_id"), upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")),
        "parent_key",
    )
    nodes = nodes.where("parent_key is null").unionByName(below)
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
