"""What text filters remove in every order in which they can be applied.

A document that fails some of the five filters survives each subset of filters
that holds none of them.  Its survivals over all 32 subsets are the bits of one
32-bit word.  Adding up these words bit by bit, with carry-save adders, gives
the survivors of every subset at once, for each part of the corpus and each
label.  Whatever an order of filters keeps or removes is a difference of two
of these numbers, so the texts are read only once for all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodeforge.llm.storage import bound_batches, stored
from nodeforge.operators.ordering import join_small

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: repeats another document.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

SUBSETS = 1 << len(FILTERS)
_COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATIONS = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that start no code point
_BITS = np.arange(SUBSETS, dtype=np.uint32)
#: For every set of failed filters, the word of the subsets that the document survives.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()  # at the six ASCII blanks only, as these are bytes
    size = len(text)
    capitals = size - len(text.translate(None, _CAPITALS))
    points = len(text.translate(None, _CONTINUATIONS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITAL_PERCENT * points) << 2
        | (len(text.translate(None, SYMBOLS)) < size) << 3
    )


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    An adder turns three words of one weight into a word of that weight and a
    carry of twice the weight, for all 32 bits at once.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third :]])
        counts += weight * ((words[:, None] >> _BITS) & np.uint32(1)).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed = pa.array([text_failures(text.as_py()) for text in batch.column("text")], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), batch.column("digest"), failed], ["doc_id", "part", "digest", "failed"]
        )


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for every row of ``docs``; ``failed`` holds a bit for each filter, A lowest.

    A document repeats another (E) if a smaller doc_id has the same text
    anywhere in the table.  A missing doc_id is not compared.
    """
    bound_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), text.cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(_measure, "doc_id long, part string, digest binary, failed int"))
    # joined by id and text, so that the copies of one text are spread over all tasks
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.when(copy, F.col("failed") + F.lit(_COPY)).otherwise(F.col("failed")).alias("failed")
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset, for each part and label within a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part").dictionary_encode()
        group = parts.indices.to_numpy() * 4 + batch.column("label").to_numpy()
        words = SURVIVAL[batch.column("failed").to_numpy()]
        order = np.argsort(group, kind="stable")
        groups, starts = np.unique(group[order], return_index=True)
        counts = [bit_counts(x).tolist() for x in np.split(words[order], starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [parts.dictionary.take(pa.array(groups // 4)), pa.array(groups % 4, pa.int32()), pa.array(counts, pa.list_(pa.int64()))],
            ["part", "label", "survivors"],
        )


def _orders() -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """For every step of every order: the order, its number, the filters applied before it, and its own filter."""
    names, steps, before, own = [], [], [], []
    for order in permutations(range(len(FILTERS))):
        done = 0
        for step, number in enumerate(order, 1):
            names.append("".join(FILTERS[k] for k in order))
            steps.append(step)
            before.append(done)
            own.append(1 << number)
            done |= 1 << number
    return names, np.array(steps), np.array(before), np.array(own)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per step of every order, from the survivors of all subsets."""
    names, steps, before, own = _orders()
    after, every = before | own, SUBSETS - 1
    for batch in batches:
        for row in batch.to_pylist():
            kept, good, toxic = (np.array(row[c], np.int64) for c in ("kept", "good", "toxic"))
            removed = kept[before] - kept[after]
            share = {f: int(removed[own == f].sum()) for f in own[: len(FILTERS)]}
            columns = [
                kept[after], removed, kept[0] - kept[own] - removed, kept[every ^ own] - kept[every],
                good[before] - good[after], toxic[before] - toxic[after], np.array([share[f] for f in own]),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(names)), pa.array(names), pa.array(steps, pa.int32()), *(pa.array(c, pa.int64()) for c in columns)],
                ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"],
            )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, for every part of the corpus.

    ``docs`` needs doc_id, source and text; the source is the part, and null
    counts as an empty name.  ``labels`` needs doc_id, quality and toxic; a
    document with several labels is good or toxic if one of them says so, one
    without labels is neither.  Null texts count as empty.  Counts are of rows,
    so a repeated row counts again.  The columns:

    * kept, removed: rows left after this step, and rows that it takes away;
    * redundant: rows that fail its filter but were removed by earlier steps;
    * unique_fails: rows that fail its filter and no other;
    * good_lost, toxic_lost: removed rows labelled good or toxic;
    * shapley: what its filter removes, summed over all orders.

    An empty table gives no rows.
    """
    good, toxic = F.coalesce(F.col("quality") == 1, F.lit(False)), F.coalesce(F.col("toxic") == 1, F.lit(False))
    marks = labels.where(good | toxic).groupBy("doc_id").agg((F.max(good.cast("int")) + 2 * F.max(toxic.cast("int"))).alias("label"))
    rows = join_small(failed_filters(docs), marks, "doc_id", "left")
    counts = rows.select("part", F.coalesce("label", F.lit(0)).alias("label"), "failed").mapInArrow(_tally, "part string, label int, survivors array<long>")

    def total(name: str, chosen: Column) -> Column:
        return F.array(*[F.sum(F.when(chosen, F.col("survivors")[s]).otherwise(0)) for s in range(SUBSETS)]).alias(name)

    label = F.col("label")
    parts = counts.groupBy("part").agg(total("kept", F.lit(True)), total("good", label.isin(1, 3)), total("toxic", label.isin(2, 3)))
    return parts.mapInArrow(_report, AUDIT_SCHEMA)
