"""Blocking of urls by rules, given ones and ones mined from labelled pages.

A url becomes a set of tokens: labels of its host, parts of its path, names in
its query.  Frequent-pattern growth finds combinations of tokens that occur
often enough among labelled pages, and keeps those whose pages are mostly bad.
Tokens that occur on exactly the same pages count as one while mining, so long
urls that repeat bring few combinations.  An inverted index on one token of each rule finds the rules that may match a
url; the url must then hold all their tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodeforge.llm.storage import stored
from nodeforge.operators.ordering import join_small

#: A mined rule covers at least this many bad pages, however many pages are labelled.
MIN_PAGES = 20
#: Share of a rule's labelled pages that are bad, at least.
MIN_CONFIDENCE = 0.6

BAD = "label:bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a url: ``host:``, ``path:`` and ``query:`` with each part."""

    def parts(kind: str, text: Column, between: str) -> Column:
        return F.transform(F.filter(F.split(text, between), lambda p: p != ""), lambda p: F.concat(F.lit(f"{kind}:"), p))

    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    names = F.regexp_replace(query, "=[^&]*", "")
    return F.array_distinct(F.concat(parts("host", url_host(url), r"\."), parts("path", url_path(url), "[/.]"), parts("query", names, "&")))


def mine_rules(pages: DataFrame, labels: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, anchor, confidence) of rules whose labelled pages are mostly bad.

    ``tokens`` lists what a url must hold: one token of each of its arrays,
    whose tokens occur on the same labelled pages.  A page has the labels of
    the document of the same id, and is bad if its quality is 0 or it is toxic.
    Pages with a null url or without labels don't count.  A rule has a row for
    each token of its rarest array, the ``anchor``.
    """
    spark = pages.sparkSession
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("page_id"))
    marks = marks.agg(F.max(F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("_bad"))
    baskets = pages.where("url is not null").select("page_id", url_tokens(F.col("url")).alias("items")).join(marks, "page_id")
    baskets = stored(baskets.select("items", "_bad", F.monotonically_increasing_id().alias("_row")))
    tokens = baskets.select("_row", "_bad", F.explode("items").alias("token"))
    # a token on fewer bad pages is in no rule; without such tokens the mining stays small
    where = [F.bit_xor(F.xxhash64("_row", F.lit(k))).alias(f"_where{k}") for k in (0, 1)]
    common = tokens.groupBy("token").agg(F.count_if("_bad").alias("_n"), *where).where(F.col("_n") >= min_pages)
    alike = common.groupBy("_where0", "_where1").agg(F.sort_array(F.collect_list("token")).alias("alike"))
    alike = stored(alike.select(F.col("alike")[0].alias("token"), "alike"))
    baskets = join_small(tokens, alike.select("token"), "token").groupBy("_row").agg(F.collect_list("token").alias("items"), F.first("_bad").alias("_bad"))
    baskets = baskets.select(F.when(F.col("_bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")).cache()
    n = baskets.count()
    if n < min_pages:
        baskets.unpersist()
        return spark.createDataFrame([], "tokens array<array<string>>, anchor string, confidence double")
    growth = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / n, minConfidence=min_confidence)
    found = growth.fit(baskets).associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
    rules = stored(found.select(F.col("antecedent").alias("rule"), "confidence"))
    baskets.unpersist()
    parts = rules.select("rule", "confidence", F.explode("rule").alias("token"))
    parts = parts.join(parts.groupBy("token").agg(F.count("*").alias("n")), "token").join(alike, "token")
    whole = parts.groupBy("rule", "confidence").agg(
        F.collect_list("alike").alias("tokens"), F.min_by("alike", F.struct("n", "token")).alias("anchors")
    )
    return whole.select("tokens", F.explode("anchors").alias("anchor"), "confidence")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, tokens, confidence) of the surest rule that holds for each distinct url; others are left out."""
    held = urls.where("url is not null").select("url").distinct().withColumn("_tokens", url_tokens(F.col("url")))
    probes = held.select("url", "_tokens", F.explode("_tokens").alias("anchor"))
    hits = join_small(probes, rules, "anchor").where(F.forall("tokens", lambda any_of: F.arrays_overlap(any_of, F.col("_tokens"))))
    hits = hits.withColumn("tokens", F.array_intersect(F.flatten("tokens"), F.col("_tokens")))
    best = hits.groupBy("url").agg(F.max(F.struct("confidence", "tokens")).alias("_best"))
    return best.select("url", "_best.tokens", "_best.confidence")


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of the given rules (verdict, host, path) that fits; else null.

    A rule fits its host and the hosts below it where the path starts with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, domain, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]), r)):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        rule, verdict = F.when(fits, F.lit(domain + prefix)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, mined, confidence.

    A given rule decides where one fits.  Elsewhere a url is blocked if a mined
    rule holds for it, whose tokens and confidence are returned, and allowed
    otherwise.  A null url has an empty host and path, and is allowed.
    """
    url = F.col("url")
    mined = match_rules(pages, mine_rules(pages, labels)).select("url", F.col("tokens").alias("_mined"), F.col("confidence").alias("_confidence"))
    rule, verdict = longest_rule(url_host(url), url_path(url), rules)
    found = F.when(F.col("_mined").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return join_small(pages.select("page_id", "url"), mined, "url", "left").select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), rule.alias("rule"),
        F.coalesce(verdict, found).alias("verdict"), F.col("_mined").alias("mined"), F.col("_confidence").alias("confidence"),
    )
