"""Mixing of sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is what its
source needs to reach its target share.  The number comes from inverting the
Poisson distribution at a uniform value hashed from the document, so a
recomputed task repeats the same documents.  The copies are then shuffled over
all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodeforge.operators.ordering import join_small

#: Without given weights a source's target is its share of characters to this power.
SMOOTHING = 0.7


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _cumulative(mean: pd.Series) -> pd.Series:
    """Probabilities of at most 0, 1, 2, ... repetitions, until the rest is below what a double can tell."""
    out = []
    for m in mean:
        total, row, k = 0.0, [], 0
        while m > 0 and (k < m or total < 1 - 1e-15) and k < 2 * m + 60:
            total += math.exp(k * math.log(m) - m - math.lgamma(k + 1))
            row.append(min(total, 1.0))
            k += 1
        out.append(row)
    return pd.Series(out, dtype=object)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, passes: float = 1.0) -> DataFrame:
    """(source, rate): the mean number of repetitions that brings each source to its share.

    Shares are of characters; the result has ``passes`` times the characters of
    ``docs`` on average.  With ``weights``, a source that they leave out gets
    rate 0.  A null source counts as the source ''.
    """
    size = F.sum(F.length(F.coalesce("text", F.lit(""))) + 1)
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(size.alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("size") / F.lit(float(total)), F.lit(SMOOTHING)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        sizes = sizes.join(given, "source", "left").fillna(0.0, "weight")
    whole = sizes.agg(F.sum("weight")).first()[0] or 1.0
    return sizes.select("source", (F.lit(passes * total / whole) * F.col("weight") / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, passes: float = 1.0, seed: int = 0,
                number: str | None = "copy") -> DataFrame:
    """The repeated rows of ``docs``, all columns, in random order over all partitions.

    ``number`` names a column that counts a document's copies from 1; it takes
    the place of one of that name, and None leaves it out.  See ``repetition_rates`` for the rates.  The draw depends on the seed, the
    id and the text; rows that repeat both are repeated equally often.
    """
    rates = repetition_rates(docs, weights, passes).select(F.col("source").alias("_source"), _cumulative("rate").alias("_cumulative"))
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = join_small(docs.withColumns({"_source": F.coalesce("source", F.lit("")), "_drawn": drawn}), rates, "_source")
    uniform = F.shiftrightunsigned("_drawn", 11) / F.lit(2.0**53)
    count = F.size(F.filter("_cumulative", lambda c: c <= uniform))
    # a rate of 0 has no distribution: such documents go
    rows = rows.withColumn("_count", F.when(F.size("_cumulative") > 0, count).otherwise(0)).where("_count > 0")
    rows = rows.select(*docs.columns, "_drawn", F.explode(F.sequence(F.lit(1), "_count")).alias("_copy"))
    order = F.xxhash64("_drawn", "_copy")
    rows = rows.repartition(order).sortWithinPartitions(order)
    counted = [] if number is None else [F.col("_copy").alias(number)]
    return rows.select(*[c for c in docs.columns if c != number], *counted)
