"""Languages of texts, also of texts that mix several.

The script of a word narrows the languages it may belong to.  Its letter
trigrams, with frequencies learned for each language, give it a score in each
of these.  The best labels for a text's words then follow by the Viterbi
algorithm with a penalty for each switch of language, so a text splits into
few spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodeforge.llm.storage import bound_batches
from nodeforge.llm.words import chunks, code_points, letter_table, mix, spans
from nodeforge.operators.ordering import join_small

TRIGRAM_BITS = 16
#: Labelled documents that are learned from, for each language, at most about.
MAX_ROWS = 3000
#: What a switch of language costs, in units of log probability.
SWITCH = 12.0

#: First code points of scripts and of what lies between them; letters outside count as "other".
SCRIPTS = (
    (0x0000, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"),
    (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFE00, "other"), (0x20000, "han"), (0x323B0, "other"),
)
SCRIPT_NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))


@cache
def script_table() -> np.ndarray:
    """The number of its script in SCRIPT_NAMES, for every code point."""
    table = np.zeros(0x110000, np.uint8)
    for start, name in SCRIPTS:
        table[start:] = SCRIPT_NAMES.index(name)
    return table


def lowered(text: str) -> str:
    """In lower case, with as many code points as before."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of lower-case texts, text starts, positions of letters, and the trigram around each."""
    codes, offsets = code_points(texts)
    inside = letter_table()[codes]
    at = np.flatnonzero(inside)
    plain = np.where(inside, codes, 32).astype(np.uint64)
    plain = np.concatenate([plain, [np.uint64(32)]])  # also before the first, by index -1
    grams = mix((plain[at - 1] << np.uint64(42)) | (plain[at] << np.uint64(21)) | plain[at + 1])
    return codes, offsets, at, (grams >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log probabilities of hashed trigrams by language, and the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray  # (trigrams, languages)
    uses: np.ndarray  # (scripts, languages)

    def label(self, texts: list[str], switch: float = SWITCH) -> Iterator[tuple[str, float, list[tuple[str, int, int]]]]:
        """(main language, score, spans) of each text; see ``languages_of``."""
        codes, offsets, at, grams = _letters([lowered(t) for t in texts])
        starts, ends = spans(letter_table()[codes])
        if not len(starts):
            yield from (("und", 0.0, []) for _ in texts)
            return
        first = np.searchsorted(at, starts)  # of each word's letters
        scores = np.add.reduceat(self.weights[grams], first)
        allowed = self.uses[script_table()[codes[starts]]]
        scores[~allowed.any(1)] = 0  # a script of no known language says nothing
        scores[~allowed & allowed.any(1)[:, None]] -= 100
        bounds = np.searchsorted(starts, np.append(offsets, len(codes)))
        single = self._single(scores, bounds, switch)
        for k, offset in enumerate(offsets):
            a, b = bounds[k], bounds[k + 1]
            if a == b:
                yield "und", 0.0, []
                continue
            path = np.full(b - a, single[k]) if single[k] >= 0 else viterbi(scores[a:b], switch)
            sizes = ends[a:b] - starts[a:b]
            main = int(np.argmax(np.bincount(path, sizes, len(self.languages))))
            mine = path == main
            total = scores[a:b][mine].sum(0)
            sure = 1 / np.exp(np.clip(total - total[main], -700, 700)).sum()
            edges = np.flatnonzero(np.diff(path, prepend=-1))
            last = np.append(edges[1:], len(path)) - 1
            found = [(self.languages[path[i]], int(starts[a + i] - offset), int(ends[a + j] - offset)) for i, j in zip(edges, last, strict=True)]
            yield self.languages[main], float(min(1.0, sure) * sizes[mine].sum() / sizes.sum()), found

    def _single(self, scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
        """The language of each text that provably has no switch in its best labels; else -1.

        Leaving the best language for a run of words costs a switch at least.
        Where no run gains more than that in any other language, none pays.
        """
        texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        totals = np.stack([np.bincount(texts, scores[:, k], len(bounds) - 1) for k in range(scores.shape[1])], 1)
        best = totals.argmax(1)
        gains = scores - scores[np.arange(len(scores)), best[texts]][:, None]
        sums = np.cumsum(gains, 0)
        # lowering each text by the whole range makes the running minimum start anew with it
        sums -= (texts * (np.ptp(sums) + np.abs(gains).max() + 1))[:, None]
        most = (sums - np.minimum.accumulate(sums - gains, 0)).max(1)
        mixed = np.bincount(texts[most > switch], minlength=len(best)) > 0
        return np.where(mixed, -1, best)


def viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """The best language of each word when each change between neighbours costs ``switch``."""
    came = np.empty(scores.shape, np.int64)
    stay, value = np.arange(scores.shape[1]), np.zeros(scores.shape[1])
    for t, row in enumerate(scores):
        top = int(value.argmax())
        moves = value < value[top] - switch
        came[t] = np.where(moves, top, stay)
        value = np.where(moves, value[top] - switch, value) + row
    path = np.empty(len(scores), np.int64)
    state = int(value.argmax())
    for t in range(len(scores) - 1, -1, -1):
        path[t] = state
        state = came[t, state]
    return path


def fit_languages(docs: DataFrame, train: Column | None = None, max_rows: int = MAX_ROWS) -> LanguageModel | None:
    """Learn from the texts of ``docs`` whose ``lang`` is not null; ``train`` narrows them.

    Of each language about ``max_rows`` texts are used, drawn by a hash of the
    id.  Returns None if there are none.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = (known if train is None else known.where(train)).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg((F.lit(float(max_rows)) / F.count("*")).alias("_share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = join_small(known, shares, "lang").where(drawn < F.col("_share")).select("lang", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                total = np.zeros((1 << TRIGRAM_BITS) + len(SCRIPT_NAMES), np.int64)
                for _, run in chunks(texts):
                    codes, _, at, grams = _letters([lowered(t) for t in run])
                    total[: 1 << TRIGRAM_BITS] += np.bincount(grams, minlength=1 << TRIGRAM_BITS)
                    total[1 << TRIGRAM_BITS :] += np.bincount(script_table()[codes[at]], minlength=len(SCRIPT_NAMES))
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "item": seen, "n": total[seen]})

    # at most a row for each language and hashed trigram
    counts = sample.mapInPandas(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << TRIGRAM_BITS) + len(SCRIPT_NAMES), len(languages)))
    table[counts["item"], counts["lang"].map(languages.index)] = counts["n"]
    grams, scripts = table[: 1 << TRIGRAM_BITS], table[1 << TRIGRAM_BITS :]
    weights = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * len(grams)))
    return LanguageModel(languages, weights.astype(np.float32), scripts >= np.maximum(1, 0.01 * scripts.sum(0)))


LABELS = "lang string, score double, spans array<struct<lang: string, start: long, end: long>>"


def languages_of(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """For each text of ``docs``: lang, score (0 to 1) and spans.

    ``lang`` is the language with most letters, ``score`` their share times the
    probability of that language for them.  ``spans`` (lang, start, end) hold
    the runs of words of one language.  A null text, one without letters, and
    any text if there is no model are ``und`` with score 0.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(LABELS)
    def label(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            rows = [("und", 0.0, [])] * len(texts)
        else:
            rows = [row for _, run in chunks(texts, 200_000) for row in shared.value.label(run)]
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return label(docs[text])
