"""Fingerprints of documents that add up over their paragraphs.

A paragraph (a line) is a set of units: itself and, for each of its words, the
run of up to three words that starts there.  Every unit hashes to a vector of 64 steps of +1 or -1, and a
document's fingerprint is the sum over its paragraphs, modulo 2**16 in each
place.  Paragraphs can so be added, taken away or reordered without reading the
rest of the document.  Equal documents have equal fingerprints; the angle
between two fingerprints tells how much of two documents agrees.

Everything is built from DataFrame functions.  Sums run over plain long
columns, two places in each, right after the rows that they add up.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = 64
MODULUS = 1 << 16
RUN_WORDS = 3
#: Neighbouring documents that one task reads together, about.
BUCKET_ROWS = 2000
MAX_BUCKETS = 1 << 16

_PAIRS = PLACES // 2
_MASK = 1 | 1 << 32  # one bit for each of two places, with room for 2**31 units


def paragraph_units(text: Column) -> Column:
    """Hashes of all units of all paragraphs of a text."""

    def units(paragraph: Column) -> Column:
        runs = F.transform(
            F.array(F.split(paragraph, " ")),
            lambda words: F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, RUN_WORDS)])),
        )[0]
        return F.array_append(runs, F.xxhash64(paragraph, F.lit(1)))

    return F.flatten(F.transform(F.split(text, "\n"), units))


def unit_sums(unit: str = "unit") -> list[Column]:
    """Aggregates that count, for each place, the units with a 1 there; and all units."""
    bits = [F.sum(F.shiftrightunsigned(unit, k).bitwiseAND(F.lit(_MASK))).alias(f"_s{k}") for k in range(_PAIRS)]
    return [F.count("*").alias("_units"), *bits]


def places() -> Column:
    """The fingerprint's places, from the results of ``unit_sums``, as signed numbers modulo 2**16."""
    low = [F.col(f"_s{k}").bitwiseAND(F.lit((1 << 32) - 1)) for k in range(_PAIRS)]
    high = [F.shiftrightunsigned(f"_s{k}", 32) for k in range(_PAIRS)]
    half = MODULUS // 2
    return F.transform(F.array(*low, *high), lambda ones: F.pmod(2 * ones - F.col("_units") + half, F.lit(MODULUS)) - half)


def written(vector: Column) -> Column:
    """A fingerprint as a string: four hexadecimal digits for each place."""
    return F.lower(F.array_join(F.transform(vector, lambda v: F.lpad(F.hex(F.pmod(v, F.lit(MODULUS))), 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two fingerprints, 0 where it is negative; 1 for equal ones."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda s, v: s + v)
    cosine = dot(a, b) / F.sqrt(F.greatest(dot(a, a) * dot(b, b), F.lit(1e-9)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def fingerprints(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``vector`` for each row; rows that agree in ``keys`` add up to one, as parts of a document do."""
    units = docs.select(*keys, F.explode(paragraph_units(F.coalesce("text", F.lit("")))).alias("unit"))
    return units.groupBy(*keys).agg(*unit_sums()).select(*keys, places().alias("vector"))


def _in_order(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``_part``: ranges of doc_id of about BUCKET_ROWS rows.

    The first document of each range is also sent to the range before it (the
    very first to the last), marked as ``_guest``, so that each document meets
    its successor.
    """
    n = docs.count()
    parts = max(1, min(MAX_BUCKETS, n // BUCKET_ROWS))
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    marks = docs.select(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], max(10_000, 10 * parts)).alias("m")).first()["m"]
    inner = sorted({m for m in marks or [] if m > float("-inf")}) if parts > 1 else []
    split = Bucketizer(splits=[float("-inf"), *(inner or [0.0]), float("inf")], inputCol="_key", outputCol="_part", handleInvalid="keep")
    rows = split.transform(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("_key")))
    rows = rows.withColumn("_part", F.col("_part").cast("int"))
    # one row for each range
    firsts = rows.groupBy("_part").agg(F.min(F.struct("doc_id")).alias("_first"))
    order = Window.orderBy("_part")
    every = Window.partitionBy()
    firsts = firsts.withColumn("_before", F.coalesce(F.lag("_part").over(order), F.max("_part").over(every)))
    home = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    away = F.struct(F.col("_before").alias("part"), F.lit(True).alias("guest"))
    rows = rows.join(F.broadcast(firsts), "_part")
    rows = rows.withColumn("_to", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("_first.doc_id")), F.array(home, away)).otherwise(F.array(home))))
    return rows.select("doc_id", "text", F.col("_to.part").alias("_part"), F.col("_to.guest").alias("_guest"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, next to those of an edited version and of the next document.

    The edit replaces the last quarter of the text by as much of the start of
    the next document in order of doc_id (nulls first, equal ids by text; after
    the last comes the first).  Returns a row per row of ``docs``: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next.  A null text is empty.
    """
    order = Window.partitionBy("_part").orderBy("_guest", "doc_id", "text")
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    following = F.coalesce("_next", F.lit(""))
    rows = _in_order(docs).withColumns({"_next": F.lead("text").over(order), "_row": F.row_number().over(order)})
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(following, F.lit(1), cut))
    rows = rows.select("_part", "_row", "_guest", "doc_id", "text", size.cast("long").alias("n_chars"), edited.alias("_edited"))
    keys = ["_part", "_row", "_guest", "doc_id", "n_chars", "edited_sha256"]
    both = F.posexplode(F.array("text", F.when(~F.col("_guest"), F.col("_edited")))).alias("_version", "text")
    rows = rows.withColumn("edited_sha256", F.sha2("_edited", 256)).select(*keys, both).where("text is not null")
    vectors = fingerprints(rows, [*keys, "_version"])
    own = vectors.groupBy(*keys).agg(
        F.max(F.when(F.col("_version") == 0, F.col("vector"))).alias("_own"), F.max(F.when(F.col("_version") == 1, F.col("vector"))).alias("_edit")
    )
    own = own.withColumn("_next", F.lead("_own").over(Window.partitionBy("_part").orderBy("_row"))).where("not _guest")
    return own.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("_own")).alias("fingerprint"), written(F.col("_edit")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edit")).alias("near_edited"), likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
