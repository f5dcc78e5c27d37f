"""The operators as jobs over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeforge.llm.filter_audit import audit_filters
from nodeforge.llm.fingerprints import compare_edits
from nodeforge.llm.host_rules import judge_documents
from nodeforge.llm.language_id import fit_languages, languages_of
from nodeforge.llm.mixing import mix_sources
from nodeforge.llm.near_duplicates import duplicate_classes
from nodeforge.llm.ngram_join import shingle_components
from nodeforge.llm.packing import pack_sequences
from nodeforge.llm.secret_scan import KINDS, secret_spans
from nodeforge.llm.storage import read
from nodeforge.llm.toxicity import fit_toxicity, toxicity_score
from nodeforge.llm.url_rules import judge_urls

#: Given url rules: verdict, host, start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id's checksum decides."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url."""
    return judge_urls(read(spark, folder, "pages"), read(spark, folder, "labels"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the ids is never learned from."""
    docs, held_out = read(spark, folder, "documents"), _held_out(5, 0)
    model = fit_toxicity(docs, read(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat every document as often as its source's target share asks for, and shuffle."""
    return mix_sources(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return duplicate_classes(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences; one row per piece, with a checksum of its ids."""
    return pack_sequences(read(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare."""
    return compare_edits(read(spark, folder, "documents"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by kind, and all spans."""
    rows = read(spark, folder, "documents").select("doc_id", secret_spans("text").alias("_spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("_spans", lambda s: s["kind"] != "novel")
    return rows.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a third of the ids is never learned from."""
    docs, held_out = read(spark, folder, "documents"), _held_out(3, 1)
    found = docs.select("doc_id", held_out.alias("held_out"), languages_of(docs, fit_languages(docs, ~held_out)).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep it if it and its host pass the quality rules."""
    return judge_documents(read(spark, folder, "documents")).drop("source")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of the filters."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each document shares nearly all shingles with, directly or through others."""
    return shingle_components(read(spark, folder, "documents"))
