"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), places)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized_rows(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, con, sql: str, places: int = 6):
    """Return a list of differences (empty when equal as multisets)."""
    got = normalized_rows(spark_rows(df), places)
    want = normalized_rows(con.execute(sql).fetchall(), places)
    if got == want:
        return []
    diffs = [f"rows: spark={len(got)} duckdb={len(want)}"]
    sg, sw = set(got), set(want)
    diffs += [f"only spark: {r}" for r in list(sorted(sg - sw, key=_key))[:5]]
    diffs += [f"only duckdb: {r}" for r in list(sorted(sw - sg, key=_key))[:5]]
    return diffs
