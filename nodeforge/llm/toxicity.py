"""Toxicity of texts by a factorization machine over hashed terms.

The machine scores a text by a weight for each of its terms plus the inner
product of latent vectors for each pair of terms.  A pair such as an insult
next to a group's name can so count for more than both words alone.

Fitting takes at most ``max_rows`` labelled texts, drawn by a hash of the id;
only their term numbers reach the driver.  The fitted weights have a fixed
size (``2 ** TERM_BITS`` rows), are broadcast, and score every whole text on
the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodeforge.llm.storage import bound_batches
from nodeforge.llm.words import chunks, letter_table, word_hashes

TERM_BITS = 18
MAX_ROWS = 16_000


def text_terms(texts) -> Iterator[np.ndarray]:
    """The distinct hashed terms (lower-case words) of each text, in order."""
    for _, run in chunks(texts):
        hashes, owner = word_hashes([t.lower() for t in run], letter_table())
        keys = np.sort((owner.astype(np.uint64) << np.uint64(TERM_BITS)) | (hashes >> np.uint64(64 - TERM_BITS)))
        keys = keys[np.diff(keys, prepend=~np.uint64(0)) != 0]
        bounds = np.searchsorted(keys, np.arange(1, len(run)).astype(np.uint64) << np.uint64(TERM_BITS))
        yield from np.split((keys & np.uint64((1 << TERM_BITS) - 1)).astype(np.int32), bounds)


@dataclass
class FactorizationMachine:
    """Logistic factorization machine over sets of term numbers."""

    bias: float
    weights: np.ndarray  # (terms,)
    factors: np.ndarray  # (terms, rank)

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, rank: int = 4, epochs: int = 12, batch: int = 128,
            rate: float = 0.3, penalty: float = 0.001, pair_penalty: float = 8.0, min_rows: int = 3, min_z: float = 3.0,
            pair_rows: int = 20, seed: int = 7) -> FactorizationMachine:
        """Adaptive-gradient descent on the log loss.

        A term of at least ``min_rows`` texts, whose share of label 1 lies
        ``min_z`` standard errors or more from the average, gets a weight:
        most terms of a corpus say nothing about the label and would add
        noise.  Latent vectors go to these terms and to all others of at least
        ``pair_rows`` texts, since a word that is neutral alone may tell much
        next to another; ``pair_penalty`` holds the vectors of the latter down.
        """
        size = 1 << TERM_BITS
        rng = np.random.default_rng(seed)
        share = min(max(float(np.mean(labels)), 1e-3), 1 - 1e-3)
        seen, marked = np.zeros(size), np.zeros(size)
        for row, label in zip(rows, labels, strict=True):
            seen[row] += 1
            marked[row] += label
        telling = (seen >= min_rows) & (np.abs(marked - share * seen) >= min_z * np.sqrt(share * (1 - share) * seen))
        known = telling | (seen >= pair_rows)
        held = np.where(telling, penalty, pair_penalty).astype(np.float32)[:, None]
        rows = [row[known[row]] for row in rows]
        model = cls(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                    (rng.normal(0, 0.01, (size, rank)) * known[:, None]).astype(np.float32))
        sum_w, sum_v, sum_b = np.full(size, 1e-6, np.float32), np.full((size, rank), 1e-6, np.float32), 1e-6
        batches = []
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            ids, terms = np.unique(np.concatenate([rows[i] for i in part]), return_inverse=True)
            batches.append((part, ids, terms, np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])))
        for _ in range(epochs):
            for at in rng.permutation(len(batches)):
                part, ids, terms, owner = batches[at]
                local = cls(model.bias, model.weights[ids], model.factors[ids])
                vectors = local.factors[terms]
                sums = _sum_rows(vectors, owner, len(part))
                error = _sigmoid(local._raw(terms, owner, len(part), sums)) - labels[part]
                sum_b += float(error.sum()) ** 2
                model.bias -= rate * float(error.sum()) / sum_b**0.5
                each = error[owner].astype(np.float32)
                grad = telling[ids] * np.bincount(terms, each, len(ids)) + penalty * local.weights
                sum_w[ids] += grad**2
                model.weights[ids] -= rate * grad / np.sqrt(sum_w[ids])
                grad = _sum_rows(each[:, None] * (sums[owner] - vectors), terms, len(ids)) + held[ids] * local.factors
                sum_v[ids] += grad**2
                model.factors[ids] -= 0.1 * rate * grad / np.sqrt(sum_v[ids])
        return model

    def _raw(self, terms: np.ndarray, owner: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
        squares = np.bincount(owner, np.square(self.factors[terms]).sum(1), n)
        return self.bias + np.bincount(owner, self.weights[terms], n) + 0.5 * (np.square(sums).sum(1) - squares)

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each set of terms; an empty set gets the bias's."""
        if not rows:
            return np.zeros(0)
        terms = np.concatenate(rows)
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return _sigmoid(self._raw(terms, owner, len(rows), _sum_rows(self.factors[terms], owner, len(rows))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sum_rows(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, values[:, k], n) for k in range(values.shape[1])], 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None,
                 max_rows: int = MAX_ROWS) -> FactorizationMachine | None:
    """Fit on documents whose ``doc_id`` has a non-null ``toxic`` label.

    ``train`` narrows the labels by an expression of ``doc_id``.  A document
    labelled more than once counts as toxic if any of its labels says so; of
    texts that share a ``doc_id`` only the first in order is learned from.
    Returns None when no labelled text is found.
    """
    bound_batches(docs.sparkSession)
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    marked = (marked if train is None else marked.where(train)).groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    n = marked.count()
    if n > max_rows:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(max_rows / n * (1 << 20)))
    # bounded by max_rows, so it can go to every executor
    labelled = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    labelled = labelled.groupBy("doc_id", "_toxic").agg(F.min("text").alias("text"))

    @F.pandas_udf("array<int>")
    def terms(text: pd.Series) -> pd.Series:
        return pd.Series(list(text_terms(text)), dtype=object)

    rows = labelled.select(terms("text").alias("terms"), "_toxic", "doc_id").toPandas().sort_values("doc_id", kind="stable")
    if rows.empty:
        return None
    return FactorizationMachine.fit([np.asarray(t, np.int32) for t in rows["terms"]], (rows["_toxic"].to_numpy() > 0).astype(np.float64))


def toxicity_score(docs: DataFrame, model: FactorizationMachine | None, text: str = "text") -> Column:
    """Probability (0 to 1) that a text of ``docs`` is toxic; 0 without a model.  A null text counts as empty."""
    if model is None:
        return F.lit(0.0)
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out, rows, size = [], [], 0
        for row in text_terms(texts):
            rows.append(row)
            size += len(row)
            if size > 500_000:
                out.append(shared.value.score(rows))
                rows, size = [], 0
        return pd.Series(np.concatenate([*out, shared.value.score(rows)]))

    return score(docs[text])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``."""
    return docs.where(toxicity_score(docs, fit_toxicity(docs, labels)) < threshold)
