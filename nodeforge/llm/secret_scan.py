"""Secrets in texts, by patterns and by how little a compressor can predict them.

Known forms are matched by patterns.  Beyond those, every long token that
follows a sensitive word is a candidate, and so are those that directly follow
a candidate, like the lines of a key.  A compressor primed with a dictionary
of code and identifiers, and with the text around the token, shows how many
bytes the token adds: names and paths add few, random keys nearly all their
length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodeforge.llm.storage import bound_batches

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # a shorter run never holds a match
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"key|secret|token|passw|passphrase|credential|auth|bearer|private|signature", re.I | re.A)
#: What may stand between two lines of one key: no words, but line breaks also as escapes.
BETWEEN = re.compile(r"(?:\\[rnt]|\W)*")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(.*?)-----END", re.S)

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")
#: A token is reported if it adds at least this many compressed bytes for each character.
NOVELTY = 0.85
#: Tokens of few different characters, of which even random ones need no more than this share of a byte each.
NARROW = ((re.compile(r"[0-9A-F]+"), 4 / 8), (re.compile(r"(?=[A-Z]*[2-7])[A-Z2-7]+=*"), 5 / 8))
#: Characters before a token that may hold the sensitive word, and that prime the compressor.
CONTEXT = 64

#: Words of program code and configuration that a secret does not consist of.
IDENTIFIERS = (
    "abstract access account address application argument array authorization available background boolean "
    "buffer button callback certificate character client collection column component condition configuration "
    "connection constant container content context controller counter credential current database default "
    "description destination development directory document domain element enabled endpoint environment error "
    "example exception execute expression extension factory false filename function generate handler header "
    "hostname identifier implementation import index information initialize instance integer interface internal "
    "iterator javascript keyboard language length library listener location manager maximum message metadata "
    "method minimum module namespace network notification number object operation option organization output "
    "package parameter parent password path permission placeholder pointer position prefix private process "
    "production profile project property protected protocol provider public python query received reference "
    "register repository request required resource response result return schema secret security selected "
    "sequence server service session settings signature source standard static status storage string structure "
    "subscription suffix system template temporary test thread timestamp token transaction true undefined "
    "unique update upload username validate value variable version visible window "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ https://www. .com/ = : "
)

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
]))


class Novelty:
    """Compressed bytes that a token adds to the text before it."""

    def __init__(self, dictionary: str = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=9)
        self.compressor = zstandard.ZstdCompressor(dict_data=primed, write_content_size=False)

    def rate(self, before: str, token: str) -> float:
        """Added bytes for each character of ``token``.

        A long token is measured in pieces of ``CONTEXT`` characters, each after
        those before it: over a longer run the compressor would learn which
        characters are in use, and even a random key would look predictable.
        """
        whole, added = before + token, 0
        for at in range(len(before), len(whole), CONTEXT):
            known = whole[max(0, at - CONTEXT) : at]
            added += len(self.compressor.compress((known + whole[at : at + CONTEXT]).encode()))
            added -= len(self.compressor.compress(known.encode()))
        return added / len(token)

    def holds(self, before: str, token: str) -> bool:
        """Whether ``token`` is about as hard to predict as a random one of its alphabet."""
        most = next((share for alphabet, share in NARROW if alphabet.fullmatch(token)), 1)
        return self.rate(before, token) >= NOVELTY * most


def _key_blocks(text: str, novelty: Novelty) -> Iterator[tuple[int, int]]:
    """What stands between the marks of private keys, from its first to its last line, where it is mostly keys."""
    for block in KEY_BLOCK.finditer(text, 0, text.rfind("-----END") + len("-----END")):
        body, start = block.group(1), block.start(1)
        tokens = [m.group() for m in CANDIDATE.finditer(body)]
        if 2 * sum(map(len, tokens)) >= len(body) and any(novelty.holds("", t) for t in tokens):
            yield start + len(body) - len(body.lstrip()), start + len(body.rstrip())


def find_secrets(text: str, novelty: Novelty) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and kind.  Spans of different kinds may overlap."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        spans += [("novel", *s) for s in _key_blocks(text, novelty)]
    known = sorted((start, end) for _, start, end in spans)
    passed, covered = 0, 0  # spans that start before the token, and how far they reach
    reach = None  # where the last token in a sensitive place ends
    for match in CANDIDATE.finditer(text):
        token = match.group()
        if token.isalpha() and (token.islower() or token.istitle()):
            continue  # a long word
        before = text[max(0, match.start() - CONTEXT) : match.start()]
        while passed < len(known) and known[passed][0] <= match.start():
            covered = max(covered, known[passed][1])
            passed += 1
        if SENSITIVE.search(before) or (reach is not None and BETWEEN.fullmatch(text, reach, match.start())):
            reach = match.end()
            if covered < match.end() and novelty.holds(before, token):
                spans.append(("novel", *match.span()))
        else:
            reach = None
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column | str) -> Column:
    """Array of (kind, start, end) for each text; empty for a null text."""

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        novelty = Novelty()
        return pd.Series([find_secrets(t or "", novelty) for t in texts], dtype=object)

    return scan(text)


def redacted(text: Column | str, mask: str = "[SECRET]") -> Column:
    """Each text with ``mask`` in place of every secret; overlapping ones share a mask.  Null stays null."""

    @F.pandas_udf(T.StringType())
    def redact(texts: pd.Series) -> pd.Series:
        novelty, out = Novelty(), []
        for text in texts:
            parts, at = [], 0
            for _, start, end in find_secrets(text or "", novelty):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return redact(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with their secrets masked; ``n_chars``, if there, follows the text."""
    bound_batches(docs.sparkSession)
    out = docs.withColumn("text", redacted("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out.select(docs.columns)
