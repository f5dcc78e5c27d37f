"""Near-duplicate documents by DartMinHash signatures and a banded join.

A text is a weighted set: its runs of five words, each weighted by how often
it occurs.  Imagine darts thrown evenly over (run, weight, time); where they
land depends only on hashes, so it is the same for every text.  A text catches
the darts that land below its weights.  Each dart also names one of
``COORDINATES`` signature positions, and a text keeps the earliest dart at each
position.  Two texts keep the same dart there with a probability equal to
their weighted Jaccard similarity.  Only darts early enough to matter are ever
looked at, which makes the work follow the number of runs, not runs times
positions.

Texts that agree in a whole band of positions become candidates.  A pair whose
signatures put it within the error of the threshold is decided exactly, on the
texts' runs.  Linked texts form classes by connected components.

Bands that very many texts share are first compared with a few hubs only, which
finds most links.  Where such a band still holds several classes, all its
members of different classes are compared, so that no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodeforge.llm.components import components
from nodeforge.llm.storage import bound_batches, stored
from nodeforge.llm.words import chunks, mix, visible_table, word_hashes
from nodeforge.operators.ordering import join_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_WIDTH = 25, 5
COORDINATES = BANDS * BAND_WIDTH
#: Standard errors of a signature's estimate within which a pair is decided exactly.
MARGIN = 3.5
ERROR = MARGIN * math.sqrt(SIMILARITY * (1 - SIMILARITY) / COORDINATES)
#: Buckets up to this size compare all their members at once; in larger ones each member first compares with two hubs.
SMALL_BUCKET = 12
#: Members of a large bucket, and bytes of their runs, that one task holds at most about twice.
BLOCK, BLOCK_BYTES = 1024, 1 << 26
#: Stands for a band where members of many buckets are compared together.
ALL_BANDS = -1

_HASH_BITS = 50
_OWNER_BITS = 64 - _HASH_BITS
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, count) of the distinct five-word runs of up to 16,384 texts.

    A text of one to four words is one run; a text without words has none.
    """
    words, owner = word_hashes(texts, visible_table())
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = np.bincount(owner, minlength=len(texts))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))  # words from here to the text's end
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    runs = words.copy()
    for k in range(1, SHINGLE_WORDS):
        following = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])[: len(words)]
        runs = mix(runs + np.where(left > k, following, np.uint64(k)))
    whole = (left >= SHINGLE_WORDS) | first
    keys = np.sort((owner[whole].astype(np.uint64) << np.uint64(_HASH_BITS)) | (runs[whole] >> np.uint64(_OWNER_BITS)))
    at = np.flatnonzero(np.diff(keys, prepend=~keys[0]))
    counts = np.diff(at, append=len(keys))
    return (keys[at] >> np.uint64(_HASH_BITS)).astype(np.int64), keys[at] & np.uint64((1 << _HASH_BITS) - 1), counts


def _throw(owner: np.ndarray, runs: np.ndarray, counts: np.ndarray, until: np.ndarray, earliest: np.ndarray) -> None:
    """Lower ``earliest`` (text, position) to the darts that the texts catch before the time ``until``.

    Weights are cut into levels [2^v - 1, 2^(v+1) - 1) and time into steps of
    2^-v, so that each region holds one dart on average.
    """
    level = 0
    while len(runs):
        steps = np.ceil(until[owner] * 2.0**level).astype(np.int64)
        at = np.repeat(np.arange(len(runs)), steps)
        step = np.arange(len(at)) - np.repeat(np.cumsum(steps) - steps, steps)
        region = mix(runs[at] + mix(step.astype(np.uint64) * np.uint64(64) + np.uint64(level + 1)))
        darts = np.searchsorted(_POISSON, (region >> np.uint64(11)).astype(np.float64) / 2.0**53)
        pick = np.repeat(np.arange(len(at)), darts)
        order = np.arange(len(pick)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(region[pick] + (order.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        spot = mix(dart)
        at = at[pick]
        time = (step[pick] + (dart >> np.uint64(12)).astype(np.float64) / 2.0**52) / 2.0**level
        height = 2.0**level * (1 + (spot >> np.uint64(32)).astype(np.float64) / 2.0**32) - 1
        caught = (height < counts[at]) & (time < until[owner[at]])
        place = owner[at] * COORDINATES + ((spot & np.uint64(0xFFFFFFFF)) % np.uint64(COORDINATES)).astype(np.int64)
        np.minimum.at(earliest, place[caught], time[caught])
        level += 1
        heavy = counts >= 2**level
        owner, runs, counts = owner[heavy], runs[heavy], counts[heavy]


def signatures(texts: list[str]) -> np.ndarray:
    """The time of the earliest dart at each position, for each text; infinite for texts without words.

    An exact time stands for its dart: two darts share one with negligible
    probability.
    """
    owner, runs, counts = weighted_shingles(texts)
    totals = np.bincount(owner, counts, len(texts))
    earliest = np.full(len(texts) * COORDINATES, np.inf)
    darts = COORDINATES * (math.log(COORDINATES) + 2)
    todo = totals > 0
    while todo.any():  # a text that left a position empty looks twice as far
        mine = todo[owner]
        _throw(owner[mine], runs[mine], counts[mine], darts / np.maximum(totals, 1), earliest)
        todo &= np.isinf(earliest.reshape(len(texts), -1)).any(1)
        darts *= 2
    return earliest.reshape(len(texts), COORDINATES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = []
        for _, run in chunks(batch.column("text").to_pylist()):
            marks = (mix(signatures(run).view(np.uint64)) >> np.uint64(48)).astype("<u2")
            signed += [x.tobytes() for x in marks]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(signed, pa.binary())], ["doc_id", "digest", "signature"])


@F.pandas_udf(T.DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of positions at which two signatures agree."""
    if not len(a):
        return pd.Series([], dtype="float64")
    x, y = (np.frombuffer(b"".join(s), "<u2").reshape(len(s), -1) for s in (a, b))
    return pd.Series((x == y).mean(1))


@F.pandas_udf(T.BinaryType())
def _runs(text: pd.Series) -> pd.Series:
    """The sorted 32-bit hashes of each text's runs; the n-th occurrence of a run has a hash of its own."""
    out = []
    for _, part in chunks(text):
        owner, runs, counts = weighted_shingles(part)
        at = np.repeat(np.arange(len(runs)), counts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        each = (mix(runs[at] * np.uint64(31) + nth.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
        out += [np.sort(x).tobytes() for x in np.split(each, np.searchsorted(owner[at], np.arange(1, len(part))))]
    return pd.Series(out, dtype=object)


def _jaccard(x: bytes, y: bytes) -> float:
    both = np.sort(np.concatenate([np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two results of ``_runs``."""
    return pd.Series([_jaccard(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and the digest that equal texts share."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def _read_runs(wanted: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, runs) of the nodes of ``wanted``, which lists each once."""
    wanted = wanted.join(nodes, "node").select("node", "digest", F.coalesce("doc_id", F.lit(-1)).alias("_id"))
    read = join_small(texts.withColumn("_id", F.coalesce("doc_id", F.lit(-1))), wanted, ["digest", "_id"])
    return stored(read.select("node", _runs("text").alias("runs")).dropDuplicates(["node"]))


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (u, v) of nodes that reach the similarity."""
    signed = nodes.select("node", "signature")
    guess = (
        pairs.join(signed.toDF("u", "_x"), "u").join(signed.toDF("v", "_y"), "v")
        .select("u", "v", _estimate("_x", "_y").alias("guess")).where(F.col("guess") >= SIMILARITY - ERROR)
    )
    guess = stored(guess)
    sure = guess.where(F.col("guess") >= SIMILARITY + ERROR).select("u", "v")
    unsure = guess.where(F.col("guess") < SIMILARITY + ERROR).select("u", "v")
    runs = _read_runs(unsure.select(F.col("u").alias("node")).union(unsure.select("v")).distinct(), nodes, texts)
    exact = unsure.join(runs.toDF("u", "_x"), "u").join(runs.toDF("v", "_y"), "v").where(_similarity("_x", "_y") >= SIMILARITY)
    return sure.union(exact.select("u", "v"))


def _buckets(nodes: DataFrame, bands: int) -> DataFrame:
    """(key, node, band, n) for nodes that agree with others in ``bands`` bands from ``band`` on; n is the bucket's size."""
    width = 2 * BAND_WIDTH
    parts = [F.substring("signature", b * width + 1, width) for b in range(BANDS)]
    keys = F.array(*[F.xxhash64(F.lit(b), *[parts[(b + k) % BANDS] for k in range(bands)]) for b in range(BANDS)])
    members = nodes.select("node", F.posexplode(keys).alias("band", "key"))
    return stored(members.join(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))


def _pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket.

    Members of a large bucket compare with two hubs: the one that shares most
    buckets with others, thus lies nearest to the middle of its group, and
    the first in a random order.  Both orders are the same in all buckets, so
    a group has few hubs and the pairs stay in proportion to its members.
    """
    small = members.where(F.col("n") <= SMALL_BUCKET).groupBy("key").agg(F.collect_list("node").alias("all"))
    small = small.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    large = members.where(F.col("n") > SMALL_BUCKET)
    large = large.join(large.groupBy("node").agg(F.sum("n").alias("degree")), "node")
    hubs = large.groupBy("key").agg(
        F.array(F.max_by("node", F.struct("degree", "node")), F.min_by("node", F.xxhash64("node"))).alias("hubs")
    )
    return small.union(large.join(hubs, "key").select("node", F.explode("hubs")))


def _candidates(nodes: DataFrame, coarse: DataFrame) -> DataFrame:
    """Pairs (u, v) of nodes to compare first, from the buckets of single bands.

    Large buckets hold many texts that are alike but not enough.  Their members
    are dealt once more by two bands together: whoever still meets there is
    most likely similar, so that the few comparisons of each text find most
    links.
    """
    crowded = coarse.where(F.col("n") > SMALL_BUCKET).select("node").distinct()
    pairs = _pairs(coarse).union(_pairs(_buckets(nodes.join(crowded, "node"), 2))).where("a != b")
    return pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def _join_classes(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (u, v) between members of one group that have different roots, as many as join their classes.

    ``rows`` are one or two blocks of the group; two are compared with each
    other only.  Where groups are single buckets, a pair that shares several
    bands is left to the first of them.
    """
    node, root, block = (rows[c].to_numpy() for c in ("node", "root", "block"))
    marks = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(len(rows), COORDINATES)
    band, runs, within = rows["band"].iat[0], rows["runs"].to_numpy(), rows["low"].iat[0] == rows["high"].iat[0]
    found = []
    for i in range(len(rows) - 1):
        rest = i + 1 + np.flatnonzero((root[i + 1 :] != root[i]) & (within | (block[i + 1 :] != block[i])))
        same = marks[rest] == marks[i]
        guess = same.mean(1)
        near = np.flatnonzero(guess >= SIMILARITY - ERROR)
        if band != ALL_BANDS:
            near = near[same[near].reshape(len(near), BANDS, BAND_WIDTH).all(2).argmax(1) == band]
        found += zip(-guess[near], [i] * len(near), rest[near], strict=True)
    above, links = {}, []

    def top(x: int) -> int:
        while x in above:
            x = above[x]
        return x

    for _, i, j in sorted(found):  # most similar first: later pairs are often joined by then
        a, b = top(root[i]), top(root[j])
        if a != b and _jaccard(runs[i], runs[j]) >= SIMILARITY:
            above[a] = b
            links.append((node[i], node[j]))
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def _mixed(coarse: DataFrame, roots: DataFrame) -> DataFrame:
    """(group, band, node, root, inner) of the members of large buckets that still hold several classes.

    Where most members of a bucket share a class, the bucket joins the group of
    that class, so that a class with many buckets is listed once; ``inner``
    marks its members.  Any other bucket is a group of its own.
    """
    members = coarse.where(F.col("n") > SMALL_BUCKET).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = stored(members)
    largest = members.groupBy("key", "root").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max(F.struct("size", "root")).alias("main"), F.count("*").alias("classes")
    )
    members = members.join(largest.where("classes > 1").drop("classes"), "key")
    most = 2 * F.col("main.size") > F.col("n")
    return stored(members.select(
        F.when(most, F.xxhash64(F.lit("class"), F.col("main.root"))).otherwise(F.col("key")).alias("group"),
        F.when(most, F.lit(ALL_BANDS)).otherwise(F.col("band")).alias("band"),
        "node", "root", (most & (F.col("root") == F.col("main.root"))).alias("inner"),
    ).distinct())


def _missed(coarse: DataFrame, roots: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (u, v) in large buckets that the hubs did not find, as many as join the classes of ``roots``.

    Groups are cut into blocks, and each two blocks are one task.  Inner
    members share a class, so their blocks meet only those of the others.
    """
    members = _mixed(coarse, roots)
    runs = _read_runs(members.select("node").distinct(), nodes, texts)
    sized = members.join(runs.select("node", F.length("runs").alias("bytes")), "node")
    inner = F.col("inner")

    def blocks(side: Column) -> Column:
        return F.ceil(F.greatest(F.count(F.when(side, 1)) / BLOCK, F.coalesce(F.sum(F.when(side, F.col("bytes"))), F.lit(0)) / BLOCK_BYTES))

    cuts = stored(sized.groupBy("group").agg(blocks(inner).alias("inside"), blocks(~inner).alias("outside")))
    members = join_small(members, cuts, "group")
    block = F.when(inner, F.col("outside") + F.pmod(F.xxhash64("node"), "inside")).otherwise(F.pmod(F.xxhash64("node"), "outside"))
    meets = F.when(inner, F.col("outside")).otherwise(F.col("outside") + F.col("inside"))
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
    members = members.select("group", "band", "node", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    members = members.join(runs.join(nodes.select("node", "signature"), "node"), "node")
    return stored(members.groupBy("group", "low", "high").applyInPandas(_join_classes, "u long, v long"))


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, digest, signature) of each document, and for each digest: rows n, doc_id, first, class_id.

    ``doc_id`` is the smallest among equal texts; ``first`` tells whether the
    digest holds the document that stands for its class.
    """
    bound_batches(docs.sparkSession)
    texts = _texts(docs)
    signed = stored(texts.mapInArrow(_sign, "doc_id long, digest binary, signature binary"))
    nodes = signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.count("*").alias("n"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))  # stable, as it is written

    coarse = _buckets(nodes, 1)
    roots = stored(components(_linked(_candidates(nodes, coarse), nodes, texts)))
    missed = _missed(coarse, roots, nodes, texts)
    if not missed.isEmpty():
        roots = components(roots.toDF("u", "v").union(missed))
    labels = nodes.select("node", "digest", "doc_id", "n")
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")
    linked = labels.join(roots, "node")
    heads = linked.groupBy("root").agg(F.min(rank).alias("head"))
    linked = linked.join(heads, "root").select("node", "head")
    labels = labels.join(linked, "node", "left")
    return signed, stored(labels.select(
        "digest", "doc_id", "n", F.coalesce(F.col("head.digest") == F.col("digest"), F.lit(True)).alias("first"),
        F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
    ))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, first.

    ``class_id`` is the smallest doc_id of the documents linked to this one,
    directly or through others, by a similarity of ``SIMILARITY`` or more; a
    document without links has its own.  ``first`` marks that document.  Equal
    texts always share a class; null counts as empty, and all empty texts are
    equal.  A null doc_id is compared like others, and gives its class an id
    only if no other member has one.
    """
    signed, labels = _classes(docs)
    labels = labels.select("digest", "class_id", F.col("doc_id").alias("_least"), "first")
    return signed.select("doc_id", "digest").join(labels, "digest").select(
        "doc_id", "class_id", (F.col("first") & F.col("doc_id").eqNullSafe(F.col("_least"))).alias("first")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one row of each class left: that of the smallest doc_id.

    Rows that repeat both doc_id and text leave one row too.
    """
    signed, labels = _classes(docs)
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    # a text that is alone and stands for its class needs no lookup
    known = labels.where(~F.col("first") | (F.col("n") > 1)).select(
        F.col("digest").alias("_digest"), F.col("doc_id").alias("_least"), F.col("first").alias("_first")
    )
    rows = join_small(docs.withColumn("_digest", digest), known, "_digest", "left")
    rows = rows.where(F.col("_first").isNull() | (F.col("_first") & F.col("doc_id").eqNullSafe(F.col("_least"))))
    again = signed.groupBy("doc_id", "digest").count().where("count > 1").select(F.col("digest").alias("_digest"), F.lit(True).alias("_again"))
    if not again.isEmpty():
        rows = join_small(rows, again.distinct(), "_digest", "left")
        rows = rows.where(F.col("_again").isNull()).unionByName(rows.where("_again").dropDuplicates(["_digest"]))
    return rows.select(*[rows[c] for c in docs.columns])
