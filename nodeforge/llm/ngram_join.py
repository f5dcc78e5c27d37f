"""Documents that share nearly all their three-word shingles, found exactly.

Two texts link when at least nine tenths of all their shingles are shared.  All
shingles are brought into one order, rare ones first.  Of two linked texts, at
most a tenth of the shingles is missing in the other, so some of the first
tenth and one more must be shared.  Frequent shingles would bring too many
texts together; they are indexed by combinations of two instead.  They fall
into small classes, and the prefix is extended until it holds so many of them
that two linked texts must share two shingles of one class.

Texts that share an index key may link.  Their groups are closed: no link leads
out of one.  Within a group, texts are compared until its components are known,
and only links that join components are kept.  Large groups are cut into
blocks, and each two blocks are one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodeforge.llm.components import components
from nodeforge.llm.storage import bound_batches, stored
from nodeforge.llm.words import chunks, mix, word_hashes
from nodeforge.operators.ordering import join_small

SHINGLE_WORDS = 3
#: Odd factor that makes a shingle's hash depend on the order of its words.
_ORDER = np.uint64(0x9E3779B97F4A7C15)
#: Smaller sets link with equal sets only.
LEAST_INDEXED = 9
#: A shingle in so many documents is frequent; a key of more texts is a large bucket.
FREQUENT = 16
#: Frequent shingles that every task knows.  If there are more, the limit above doubles until they fit.
MOST_FREQUENT = 1 << 20
#: Shingles that one task counts, and bytes of sets in one block of a group.
COUNTED, BLOCK_BYTES = 1 << 22, 1 << 25
_SKETCH = 1024
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@cache
def _word_table() -> np.ndarray:
    """For every code point, whether it belongs to a word."""
    table = np.ones(0x110000, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles.

    A text of one or two words is one shingle; a text without words has none.
    """
    words, owner = word_hashes([t.encode().translate(_LOWER).decode() for t in texts], _word_table())
    sizes = np.bincount(owner, minlength=len(texts))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))  # words from here to the text's end
    runs = words.copy()
    for k in range(1, SHINGLE_WORDS):
        following = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])[: len(words)]
        runs = mix(runs * _ORDER + np.where(left > k, following, np.uint64(k)))
    whole = (left >= SHINGLE_WORDS) | (np.diff(owner, prepend=-1) != 0)
    runs, owner = runs[whole], owner[whole]
    order = np.argsort(runs)
    order = order[np.argsort(owner[order], kind="stable")]
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return np.split(runs[new], np.searchsorted(owner[new], np.arange(1, len(texts))))


def _parts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """All shingles, packed by the part in which they are counted."""
    waiting, n = [], 0

    def packed() -> pa.RecordBatch:
        runs = np.concatenate(waiting)
        part = (runs & np.uint64(parts - 1)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used, starts = np.unique(part[order], return_index=True)
        marks = np.split((runs[order] >> np.uint64(32)).astype("<u4"), starts[1:])
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array([m.tobytes() for m in marks], pa.binary())], ["part", "marks"])

    for batch in batches:
        for _, texts in chunks(batch.column("text").to_pylist()):
            sets = shingle_sets(texts)
            waiting += sets
            n += sum(map(len, sets))
            if n >= COUNTED:
                yield packed()
                waiting, n = [], 0
    if n:
        yield packed()


def _count(rows: pa.Table, parts: int, least: int) -> pa.Table:
    """The shingles of one part that occur in ``least`` documents."""
    marks = np.sort(np.frombuffer(b"".join(rows.column("marks").to_pylist()), "<u4"))
    at = np.flatnonzero(np.diff(marks.astype(np.int64), prepend=-1))
    n = np.diff(at, append=len(marks))
    often = n >= least
    return pa.table({"mark": marks[at[often]].astype(np.int64) * parts + rows.column("part")[0].as_py(), "n": n[often]})


def frequent_shingles(texts: DataFrame, least: int = FREQUENT, most: int = MOST_FREQUENT) -> tuple[int, np.ndarray, int]:
    """(parts, marks, limit): marks of the shingles in ``limit`` documents or more, at most ``most`` of them.

    All documents are counted.  ``limit`` is ``least``, doubled until the marks
    are few enough.  In a very large table two shingles may share a mark and
    count as frequent together, which changes the work but not the result.
    """
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 << max(3, math.ceil(math.log2(1 + size / 6 / COUNTED)))  # a word has about six characters
    packed = texts.select("text").mapInArrow(partial(_parts, parts=parts), "part long, marks binary")

    def count(rows: pa.Table) -> pa.Table:
        return _count(rows, parts, least)

    counted = stored(packed.groupBy("part").applyInArrow(count, "mark long, n long"))
    doublings = F.floor(F.log2(F.col("n") / least))
    by_size = dict(counted.groupBy(doublings.alias("d")).count().collect())  # a row for each doubling
    k = 0
    while sum(n for d, n in by_size.items() if d >= k) > most:
        k += 1
    limit = least << k
    marks = counted.where(F.col("n") >= limit).select("mark").toPandas()["mark"].to_numpy(np.uint64)
    return parts, np.sort(marks), limit


def _classes(size: int) -> set[int]:
    """Numbers of classes of frequent shingles that a set uses: one for each power of two its partners may reach."""
    return {max(1, 1 << n.bit_length() - 4) for n in (size, -(-9 * size // 10))}


def index_keys(runs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys of a set: any linked set has one of them too.  ``frequent`` marks its frequent shingles."""
    need = len(runs) // 10 + 1
    rare = runs[~frequent][:need]
    need -= len(rare)
    if not need:
        return rare
    keys, often = [rare], runs[frequent]
    for classes in _classes(len(runs)):
        kind = (often & np.uint64(classes - 1)).astype(np.int64)
        order = np.argsort(kind, kind="stable")
        # all but the first of each class add a shingle that a linked set can't avoid
        more = np.ones(len(often), np.int64)
        more[order[np.diff(kind[order], prepend=-1) != 0]] = 0
        order = order[order <= np.searchsorted(np.cumsum(more), need)]
        kind = kind[order]
        for lag in range(1, len(order)):
            same = np.flatnonzero(kind[lag:] == kind[:-lag])
            if not len(same):
                break
            keys.append(mix(often[order[same]] + mix(often[order[same + lag]])))
    return np.unique(np.concatenate(keys))


def sketch(runs: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles, whether the set holds an odd number of them.

    Two sketches differ in no more bits than the sets differ in shingles.
    """
    odd = np.bincount((runs >> np.uint64(8) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def _sign(batches: Iterator[pa.RecordBatch], parts: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Digest, size, sketch and index keys of each text's set."""
    shift = np.uint64(42)
    likely = np.zeros(1 << 22, bool)  # most shingles are ruled out here
    shown = marks // np.uint64(parts)
    likely[(shown >> (shift - np.uint64(32))).astype(np.int64)] = True
    for batch in batches:
        rows = []
        for _, texts in chunks(batch.column("text").to_pylist()):
            for runs in shingle_sets(texts):
                bits, keys = b"", None
                if len(runs) >= LEAST_INDEXED:
                    frequent = likely[(runs >> shift).astype(np.int64)]
                    maybe = runs[frequent]
                    mine = (maybe >> np.uint64(32)) * np.uint64(parts) + (maybe & np.uint64(parts - 1))
                    frequent[frequent] = marks[np.minimum(np.searchsorted(marks, mine), len(marks) - 1)] == mine if len(marks) else False
                    keys = index_keys(runs, frequent).view(np.int64)
                    bits = sketch(runs, max(128, 1 << len(runs).bit_length())).tobytes()
                rows.append((hashlib.md5(runs.tobytes()).digest(), len(runs), bits, keys))
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64())])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "digest", "n_shingles", "sketch", "keys"])


@F.pandas_udf(T.BooleanType())
def _may_link(x: pd.Series, y: pd.Series, total: pd.Series) -> pd.Series:
    """Whether two sketches allow a link of sets that hold ``total`` shingles together."""
    out = []
    for a, b, n in zip(x, y, total, strict=True):
        a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
        b = np.bitwise_xor.reduce(b.reshape(-1, len(a)))
        out.append(19 * int(np.bitwise_count(a ^ b).sum()) <= n)
    return pd.Series(out, dtype=bool)


def _meetings(nodes: DataFrame, bucket: int) -> DataFrame:
    """Pairs (u, v) that join all texts that may link, directly or through others."""
    index = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    large = stored(index.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("hub")).where(F.col("n") > bucket).drop("n"))
    index = join_small(index, large, "key", "left")
    stars = index.where("hub < node").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    met = index.where("hub is null").groupBy("key").agg(F.collect_list(F.struct("node", "n_shingles")).alias("all")).where(F.size("all") > 1)
    met = met.select(F.explode("all").alias("a"), "all")
    other = F.filter("all", lambda b: (b["node"] < F.col("a.node")) & (
        10 * F.least(b["n_shingles"], F.col("a.n_shingles")) >= 9 * F.greatest(b["n_shingles"], F.col("a.n_shingles"))
    ))
    pairs = met.select(F.col("a.node").alias("u"), F.explode(other).alias("b")).select("u", F.col("b.node").alias("v")).distinct()
    marks = nodes.where("keys is not null").select("node", "n_shingles", "sketch")
    close = pairs.join(marks.toDF("u", "_m", "_x"), "u").join(marks.toDF("v", "_n", "_y"), "v").where(_may_link("_x", "_y", F.col("_m") + F.col("_n")))
    return close.select("u", "v").union(stars.distinct())


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 90 * (len(both) - shared)


def link_components(sets: list[np.ndarray], side: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first set of its component; with ``side``, only sets of different sides are compared."""
    roots, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    marks = np.stack([sketch(s, _SKETCH).view(np.uint64) for s in sets])
    for i in range(len(sets) - 1):
        apart = roots[i + 1 :] != roots[i]
        if side is not None:
            apart &= side[i + 1 :] != side[i]
        rest = i + 1 + np.flatnonzero(apart)
        differ = np.bitwise_count(marks[rest] ^ marks[i]).sum(1, dtype=np.int64)
        near = 19 * differ <= sizes[rest] + sizes[i]
        for j in rest[near][np.argsort(differ[near], kind="stable")]:
            if roots[j] != roots[i] and _linked(sets[i], sets[j]):
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
    return roots


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from texts to the first of their component; the rows are sorted by task."""
    task, rows = None, {}

    def links() -> pa.RecordBatch:
        nodes = sorted(rows)
        side = np.array([rows[n][1] for n in nodes])
        found = link_components([np.frombuffer(rows[n][0], np.uint64) for n in nodes], side if task and task[1] != task[2] else None)
        pairs = [(n, nodes[r]) for n, r in zip(nodes, found.tolist(), strict=True) if nodes[r] != n]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["u", "v"])

    for batch in batches:
        for row in batch.to_pylist():
            if (row["group"], row["low"], row["high"]) != task:
                if len(rows) > 1:
                    yield links()
                task, rows = (row["group"], row["low"], row["high"]), {}
            rows[row["node"]] = row["runs"], row["block"]
    if len(rows) > 1:
        yield links()


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in chunks(batch.column("text").to_pylist()):
            runs = [s.tobytes() for s in shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays([pa.array([hashlib.md5(r).digest() for r in runs], pa.binary()), pa.array(runs, pa.binary())], ["digest", "runs"])


def _links(nodes: DataFrame, texts: DataFrame, bucket: int, block_bytes: int) -> DataFrame:
    """Links (u, v) between nodes, as many as join each component."""
    groups = components(_meetings(nodes, bucket)).withColumnRenamed("root", "group")
    groups = stored(groups.join(nodes.select("node", "digest", "doc_id", "n_shingles"), "node"))
    large = groups.groupBy("group").agg(F.ceil(8 * F.sum("n_shingles") / block_bytes).alias("blocks")).where("blocks > 1")
    groups = join_small(groups, large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    known = F.coalesce("doc_id", F.lit(-1)).alias("_id")
    wanted = join_small(texts.select("text", known), groups.select(known).distinct(), "_id")
    sets = wanted.select("text").mapInArrow(_read_sets, "digest binary, runs binary")
    rows = sets.join(groups.drop("doc_id", "n_shingles"), "digest")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "runs")
    tasks = rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return tasks.mapInArrow(_compare, "u long, v long")


def shingle_components(docs: DataFrame, frequent: int = FREQUENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``, which needs doc_id and text.

    Two documents link when their sets of shingles share at least 90 of 100.
    ``component_id`` is the smallest doc_id that links reach from a document,
    its own included.  Letters A to Z count as lower case.  Null and blank
    texts have no shingles and link with nothing.  A document without doc_id is
    compared like others, but gives a component its id in no case.

    ``frequent`` is the number of documents from which on a shingle is indexed
    in combinations only; it and ``block_bytes`` change the work, not the result.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts, marks, limit = frequent_shingles(texts, frequent)
    signed = stored(texts.mapInArrow(partial(_sign, parts=parts, marks=marks), "doc_id long, digest binary, n_shingles long, sketch binary, keys array<long>"))
    nodes = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "keys")]
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))  # stable, as it is written
    roots = components(stored(_links(nodes, texts, limit, block_bytes)))

    linked = nodes.select("node", "digest", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = linked.select("digest", "root").join(least, "root").select("digest", "component_id")
    rows = signed.select("doc_id", "digest", "n_shingles").join(labels, "digest", "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
