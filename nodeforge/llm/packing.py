"""Packing of documents into training sequences by lexical retrieval.

Documents become token ids.  Whole windows of a long document are sequences
of their own; what is left of each document is packed.  The leftovers are
dealt into shards of bounded size, sorted by their heaviest terms, so that
similar ones share a shard.  Each shard has a BM25 inverted index over
its leftovers, with document frequencies counted over all shards.  A seed asks
the index for its nearest unused neighbours, which fill its window in that
order; the last one is cut to fit, and its rest stays available.  Only the
last sequence of a shard can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodeforge.llm.storage import bound_batches, stored
from nodeforge.llm.tokens import tokenizer, vocabulary_path
from nodeforge.llm.words import chunks

WINDOW = 2048
END_ID = 1
#: A shard closes at this many leftovers.
SHARD_DOCUMENTS = 2048
QUERY_TERMS = 16
#: Heaviest terms by which leftovers are sorted into shards.
DEAL_TERMS = 3
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, doc_tokens long, ids binary"
PLACED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _cut(path: str, window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, width = np.array([END_ID], "<u4").tobytes(), 4 * window
        for batch in batches:
            for first, run in chunks(batch.column("text").to_pylist()):
                owner, start, total, ids = [], [], [], []
                for i, data in enumerate(tokenizer(path).encode(run), first):
                    data += end
                    for at in range(0, len(data), width):
                        owner.append(i)
                        start.append(at // 4)
                        total.append(len(data) // 4)
                        ids.append(data[at : at + width])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(start, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "doc_tokens", "ids"],
                )

    return cut


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term, in how many of the task's leftovers it occurs; term -1 counts leftovers, -2 their ids."""
    seen, rows, size = np.zeros(0, np.int64), 0, 0
    for batch in batches:
        for data in batch.column("ids").to_pylist():
            terms = np.unique(np.frombuffer(data, "<u4"))
            if terms[-1] >= len(seen):
                seen = np.pad(seen, (0, int(terms[-1]) + 1 - len(seen)))
            seen[terms] += 1
            rows, size = rows + 1, size + len(data) // 4
    terms = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([terms, [-1, -2]])), pa.array(np.concatenate([seen[terms], [rows, size]]))], ["term", "n"]
    )


class Shard:
    """A BM25 index over a bounded number of leftovers, and the sequences packed from it."""

    def __init__(self, pieces: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.pieces, n = pieces, len(pieces)
        self.lengths = np.array([len(p) for p in pieces])
        keys, counts = np.unique(np.concatenate(pieces).astype(np.int64) * n + np.repeat(np.arange(n), self.lengths), return_counts=True)
        terms, self.owners = keys // n, keys % n
        norm = K1 * (1 - B + B * self.lengths[self.owners] / mean_length)
        self.weights = rarity[terms] * counts * (K1 + 1) / (counts + norm)
        self.first = np.searchsorted(terms, np.arange(terms[-1] + 2))
        order = np.lexsort((-self.weights, self.owners))  # each leftover's own terms, heaviest first
        self.own_terms = terms[order]
        self.own_first = np.searchsorted(self.owners[order], np.arange(n + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused leftovers that share a term with the seed, most similar first."""
        mine = self.own_terms[self.own_first[seed] : self.own_first[seed + 1]][:QUERY_TERMS]
        lists = [slice(self.first[t], self.first[t + 1]) for t in mine]
        owners = np.concatenate([self.owners[s] for s in lists])
        scores = np.bincount(owners, np.concatenate([self.weights[s] for s in lists]), len(unused)) * unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]

    def sequences(self, window: int) -> Iterator[list[tuple[int, int, int]]]:
        """Lists of (leftover, from, to) that fill one window each; every id is used once."""
        unused, taken = np.ones(len(self.pieces), bool), np.zeros(len(self.pieces), np.int64)
        seeds = np.argsort(-self.lengths, kind="stable")
        for at, seed in enumerate(seeds):
            if not unused[seed]:
                continue
            unused[seed] = False
            sequence = [(int(seed), int(taken[seed]), int(self.lengths[seed]))]
            room = window - (self.lengths[seed] - taken[seed])
            for ranked in (self.neighbours(seed, unused) if room else (), seeds[at + 1 :]):
                for i in ranked:
                    if not room:
                        break
                    if unused[i]:
                        part = min(room, self.lengths[i] - taken[i])
                        sequence.append((int(i), int(taken[i]), int(taken[i] + part)))
                        taken[i] += part
                        room -= part
                        unused[i] = taken[i] < self.lengths[i]
            yield sequence


def _lead(statistics):
    """Column function: the heaviest terms of each leftover that others have too, heaviest first."""

    @F.pandas_udf("array<int>")
    def lead(ids: pd.Series) -> pd.Series:
        rarity, mean_length = statistics.value
        alone, out = rarity.max(initial=0), []  # the rarity of terms that one leftover has
        for data in ids:
            terms, counts = np.unique(np.frombuffer(data, "<u4"), return_counts=True)
            weights = rarity[terms] * counts / (counts + K1 * (1 - B + B * len(data) / 4 / mean_length))
            weights[rarity[terms] >= alone] = 0
            out.append(terms[np.argsort(-weights, kind="stable")[:DEAL_TERMS]].astype(np.int32))
        return pd.Series(out, dtype=object)

    return lead


def _fill(statistics, window: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, mean_length = statistics.value
        number = TaskContext.get().partitionId() << 36
        held: list[tuple] = []

        def pack() -> pa.RecordBatch:
            nonlocal number
            shard = Shard([np.frombuffer(r[3], "<u4") for r in held], rarity, mean_length)
            rows = []
            for sequence in shard.sequences(window):
                offset = 0
                for i, start, end in sequence:
                    doc_id, first, total, data = held[i]
                    rows.append((doc_id, first + start, end - start, total, number, offset, data[4 * start : 4 * end]))
                    offset += end - start
                number += 1
            held.clear()
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids")), strict=True):
                held.append(row)
                if len(held) == SHARD_DOCUMENTS:
                    yield pack()
        if held:
            yield pack()

    return fill


def pack_sequences(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and place each in a sequence of at most ``window`` ids.

    Returns a row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens (ids of the whole document, closed by id 1),
    sequence_id, offset in the sequence, and ids (little-endian 32-bit).  A
    null text is empty and has its closing id only.  Rows that repeat a doc_id,
    or have none, are packed like any others.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    cut = _cut(vocabulary_path(tokenizer_dir), window)
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, PIECES), compression="zstd")
    full = F.length("ids") == 4 * window
    left = pieces.where(~full)
    counted = left.select("ids").mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen = {r["term"]: r["n"] for r in counted.toLocalIterator()}  # at most a row for each id of the vocabulary
    n, size = seen.pop(-1, 0) or 0, seen.pop(-2, 0) or 0
    rarity = np.zeros(max(seen, default=0) + 1, np.float64)
    for term, count in seen.items():
        rarity[term] = np.log1p((n - count + 0.5) / (count + 0.5))
    statistics = spark.sparkContext.broadcast((rarity, max(1.0, size / max(1, n))))

    # the hash spreads leftovers with the same terms over as many shards as they need
    deal = ["_lead", "_hash"]
    dealt = left.withColumns({"_lead": _lead(statistics)("ids"), "_hash": F.xxhash64("doc_id", "start", "ids")})
    packed = dealt.repartitionByRange(*deal).sortWithinPartitions(*deal).drop(*deal).mapInArrow(_fill(statistics, window), PLACED)
    alone = pieces.where(full).select(
        "doc_id", "start", F.lit(window).cast("long").alias("length"), "doc_tokens",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids",
    )
    return packed.unionByName(alone)
