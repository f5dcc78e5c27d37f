"""Fixed-width and delimited text fields as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def cols(line: Column, first: int, last: int) -> Column:
    """Characters ``first``..``last`` (1-based, inclusive); shorter lines give less."""
    return F.substring(line, first, last - first + 1)


def field(line: Column, first: int, last: int) -> Column:
    """Trimmed fixed-width field; blank becomes null."""
    return F.nullif(F.trim(cols(line, first, last)), F.lit(""))


def int_field(line: Column, first: int, last: int) -> Column:
    return field(line, first, last).try_cast("int")


def double_field(line: Column, first: int, last: int) -> Column:
    return field(line, first, last).try_cast("double")


def trim_ws(c: Column) -> Column:
    """Trim blanks and tabs on both sides."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def file_name(path: Column) -> Column:
    """Last part of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_name(path: Column) -> Column:
    """Name of the folder holding a file."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
