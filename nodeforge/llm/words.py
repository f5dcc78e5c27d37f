"""Hashes of the words of many texts at once, as NumPy arrays.

Texts are joined in chunks of about 250,000 characters, so memory stays
bounded however many rows an Arrow batch holds; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

CHUNK_CHARS = 250_000
_K = np.uint64(0x9E3779B97F4A7C15)
_K_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def visible_table() -> np.ndarray:
    """For every code point, whether it is not white space."""
    return np.fromiter((not chr(i).isspace() for i in range(0x110000)), bool, 0x110000)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(size - 1, k)]), dtype=np.uint64) for k in (_K, _K_INVERSE))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd multiplier and of its inverse modulo 2**64."""
    size = 1 << max(18, int(n - 1).bit_length())
    if size > 1 << 24:  # a single huge text: not worth keeping
        return _powers.__wrapped__(n)
    return _powers(size)


def chunks(texts: Iterable[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(first index, texts) of runs of texts with about ``limit`` characters; null becomes empty."""
    first, size, run = 0, 0, []
    for text in texts:
        text = text or ""
        if run and size + len(text) > limit:
            yield first, run
            first, size, run = first + len(run), 0, []
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, one line feed after each, and where each text starts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    return codes, np.cumsum(lengths) - lengths


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edge[::2], edge[1::2]


def word_hashes(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (run of code points of ``table``) and the index of its text."""
    codes, offsets = code_points(texts)
    inside = table[codes]
    starts, _ = spans(inside)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = powers(len(codes))
    weighted = (codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)]
    weighted[~inside] = 0
    hashes = mix(np.add.reduceat(weighted, starts) * down[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1
