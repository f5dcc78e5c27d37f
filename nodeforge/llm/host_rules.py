"""Quality rules on documents, and verdicts on the hosts that they come from.

Each document is measured once.  Per host, the share of documents that fail a
rule is drawn towards the share over all hosts, by a beta prior estimated from
the spread between hosts; a host with few documents so needs more than a few
bad ones to be condemned.  A document goes if it fails the basic rules itself
or if its host fails any rule too often.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodeforge.llm.storage import stored
from nodeforge.operators.ordering import join_small

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
RUN_WORDS = 5
#: A host is condemned when its smoothed share of failing documents exceeds this.
HOST_LIMIT = 0.5


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of five words which occurs twice or more."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - RUN_WORDS), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)])
    )

    def covered(at: Column) -> Column:  # each run adds the words that the one before it doesn't hold
        return F.aggregate(
            F.sequence(F.lit(1), F.size(at) - 1), F.lit(RUN_WORDS), lambda n, k: n + F.least(F.lit(RUN_WORDS), F.get(at, k) - F.get(at, k - 1))
        )

    def again(pairs: Column) -> Column:  # sorted by hash: a repeated run has an equal neighbour
        same = lambda k, j: F.coalesce(F.get(pairs, k)["h"] == F.get(pairs, j)["h"], F.lit(False))
        places = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        return _bound(F.sort_array(F.transform(places, lambda k: F.get(pairs, k)["i"])), covered)

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _bound(pairs, again)).otherwise(0)

    return F.when(F.size(words) > RUN_WORDS, _bound(runs, count)).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source and the counts that the rules use, for each document.  A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    counted = _bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        "doc_id", "source", counted.alias("_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "source", "_words.n_words", "word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words")


def rules() -> dict[str, Column]:
    """By name, whether a measured document fails."""
    n = F.col("n_words")
    return {
        "short": n < 10,
        "repetitive": 100 * F.col("n_repeat_words") > 20 * n,
        "symbols": 10 * F.col("n_symbols") > n,
        "same_lines": 10 * F.col("n_dup_lines") > n,
        "odd_words": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
    }


def host_verdicts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """(source, documents, one smoothed failure rate for each rule, host_kept).  A null source is the host ''."""
    names = list(rules())
    fails = [F.sum(F.when(failed, 1).otherwise(0)).cast("double").alias(name) for name, failed in rules().items()]
    hosts = measured.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count("*").alias("documents"), *fails)
    n = F.col("documents")
    mean = {name: F.sum(name) / F.sum(n) for name in names}
    totals = hosts.agg(F.count("*").alias("_hosts"), F.sum(n).alias("_n"), *[m.alias(name) for name, m in mean.items()]).first()
    if not totals["_hosts"]:
        return hosts.withColumn("host_kept", F.lit(True))
    # spread between hosts beyond what chance gives; its size sets how many documents the prior is worth
    spread = hosts.agg(*[(F.sum(n * F.pow(F.col(r) / n - totals[r], F.lit(2))) / totals["_n"]).alias(r) for r in names]).first()
    rates = {}
    for name in names:
        m, chance = totals[name], totals[name] * (1 - totals[name])
        excess = spread[name] - chance * totals["_hosts"] / totals["_n"]
        worth = min(1000.0, max(2.0, chance / excess - 1)) if excess > 0 else 1000.0
        rates[name] = (F.col(name) + worth * m) / (n + worth)
    out = hosts.select("source", "documents", *[rate.alias(name) for name, rate in rates.items()])
    return out.withColumn("host_kept", F.greatest(*names) <= limit)


def judge_documents(docs: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """One row per document: doc_id, source, its counts, base_failed, host_kept, kept.

    A document fails the basic rules if it has under ten words or if over a
    fifth of them lie in repeated runs of five.
    """
    measured = stored(measure(docs))
    hosts = host_verdicts(measured, limit).select(F.col("source").alias("_host"), "host_kept")
    failed = rules()["short"] | rules()["repetitive"]
    rows = join_small(measured.withColumn("_host", F.coalesce("source", F.lit(""))), hosts, "_host").drop("_host")
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
