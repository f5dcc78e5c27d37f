"""Repeatable pseudo-randomness from content, independent of partitioning.

``h(s)`` is the integer value of the first 15 hex digits of ``md5(s)`` (60
bits).  A uniform value in [0, 1) is ``(h >> 8) / 2**52``.  Because the value
depends only on the text ``s``, splits, samples and initial weights are the
same under any partitioning and on any engine that has md5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)
HASH_BITS = 60


def _part(p) -> Column:
    if isinstance(p, Column):
        return p.cast("string")
    return F.lit(str(p))


def key_text(*parts) -> Column:
    """Join parts with ':' into the hashed text, e.g. ``42:split:7:19``."""
    return F.concat_ws(":", *[_part(p) for p in parts])


def h_of(text: Column) -> Column:
    """60-bit integer hash of a text column."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def h(*parts) -> Column:
    """60-bit integer hash of ':'-joined parts."""
    return h_of(key_text(*parts))


def uniform_of(text: Column) -> Column:
    """Uniform value in [0, 1) from a text column."""
    return F.shiftright(h_of(text), 8) / F.lit(TWO_POW_52)


def uniform(*parts) -> Column:
    return uniform_of(key_text(*parts))


def standard_normal(prefix: Column) -> Column:
    """Box-Muller normal value from ``prefix:a`` and ``prefix:b``."""
    a = F.lit(1.0) - uniform_of(F.concat(prefix, F.lit(":a")))
    b = uniform_of(F.concat(prefix, F.lit(":b")))
    return F.sqrt(F.lit(-2.0) * F.log(a)) * F.cos(F.lit(2.0 * math.pi) * b)


def hash_bucket(hash_col: Column, bits: int = 10) -> Column:
    """Order-preserving bucket of a 60-bit hash: its top ``bits`` bits."""
    return F.shiftright(hash_col, HASH_BITS - bits)
