"""Order-dependent operators that never gather a whole table in one task.

Spark has no row order and a window with ``orderBy`` but no ``partitionBy``
moves every row to one partition.  The helpers here rank and accumulate in
bounded buckets instead:

* ``running_total`` / ``global_rank``: rows are bucketed by an order-preserving
  function of the first sort key (quantile bounds, or the top bits of a
  uniform hash), ranked inside each bucket, and shifted by the total of the
  preceding buckets.  Only the small table of bucket sizes sees an
  unpartitioned window.
* ``rank_within`` / ``carry_forward``: per-key positions and "last value so
  far" over an integer order column (line numbers), cut into fixed blocks so a
  key that holds a large share of all rows is still spread over many tasks.
* ``join_small``: a broadcast join taken only after the small side's size was
  counted, with a shuffle join beyond the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROW_LIMIT = 200_000


def _spark(df: DataFrame):
    return df.sparkSession


def default_buckets(df: DataFrame) -> int:
    parts = int(_spark(df).conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, min(4096, parts * 2))


def order_key(df: DataFrame, column: str) -> Column:
    """A long or double column that never decreases when ``column`` increases."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c.cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.StringType):
        # first 7 bytes of the UTF-8 text, right-padded: follows binary order
        head = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("long").cast("double")
    raise TypeError(f"cannot bucket by column {column} of type {dtype}")


def quantile_bucket(df: DataFrame, column: str, n_buckets: int | None = None) -> Column:
    """Bucket index from approximate quantile bounds of ``column`` (nulls first).

    One aggregate job computes ``n_buckets - 1`` bounds; the bounds (a bounded
    list of numbers) become the splits of a JVM-side binary-search bucketizer.
    """
    n = n_buckets or default_buckets(df)
    key = order_key(df, column)
    probs = [i / n for i in range(1, n)]
    row = df.select(F.percentile_approx(key, probs, 10_000).alias("b")).first()
    bounds = sorted(set(v for v in (row["b"] or []) if v is not None))
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        return F.when(key.isNull(), F.lit(-1)).otherwise(F.lit(0))
    tmp_in, tmp_out = "_nf_bkey", "_nf_bidx"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp_in, outputCol=tmp_out, handleInvalid="keep")
    return _BucketizerColumn(bucketizer, key, tmp_in, tmp_out)


class _BucketizerColumn:
    """Marker carrying a bucketizer; applied by ``_with_bucket``."""

    def __init__(self, bucketizer, key, tmp_in, tmp_out):
        self.bucketizer, self.key, self.tmp_in, self.tmp_out = bucketizer, key, tmp_in, tmp_out


def _with_bucket(df: DataFrame, name: str, bucket) -> DataFrame:
    if isinstance(bucket, _BucketizerColumn):
        d = df.withColumn(bucket.tmp_in, bucket.key)
        d = bucket.bucketizer.transform(d)
        d = d.withColumn(
            name,
            F.when(F.col(bucket.tmp_in).isNull(), F.lit(-1)).otherwise(F.col(bucket.tmp_out).cast("int")),
        )
        return d.drop(bucket.tmp_in, bucket.tmp_out)
    return df.withColumn(name, bucket)


def bucketed(df: DataFrame, column: str, name: str, n_buckets: int | None = None) -> DataFrame:
    """Add the bucket of each row: buckets hold about equally many rows and follow the order of ``column``."""
    return _with_bucket(df, name, quantile_bucket(df, column, n_buckets))


def running_total(
    df: DataFrame,
    order: Sequence,
    value: Column | str,
    name: str,
    partition_by: Sequence[str] = (),
    bucket=None,
    inclusive: bool = True,
    n_buckets: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` in ``order`` within ``partition_by`` groups.

    ``partition_by`` should have few distinct values (e.g. a split name);
    the bucket offsets table has one row per (group, bucket) and is broadcast.
    ``bucket`` may be a column that never decreases along ``order`` (for
    example the top bits of a hash); otherwise quantile buckets of the first
    order column are used.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if bucket is None:
        first = order[0]
        if not isinstance(first, str):
            raise ValueError("bucket is required when the first order key is an expression")
        bucket = quantile_bucket(df, first, n_buckets)
    val = F.col(value) if isinstance(value, str) else value
    b = "_nf_bucket"
    d = _with_bucket(df, b, bucket).withColumn("_nf_val", val)
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy(*partition_by, b).orderBy(*order_cols).rowsBetween(*frame)
    d = d.withColumn("_nf_local", F.coalesce(F.sum("_nf_val").over(w), F.lit(0)))
    sizes = d.groupBy(*partition_by, b).agg(F.sum("_nf_val").alias("_nf_size"))
    wo = Window.partitionBy(*partition_by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_nf_off", F.coalesce(F.sum("_nf_size").over(wo), F.lit(0))).drop("_nf_size")
    out = d.join(F.broadcast(offsets), [*partition_by, b], "inner")
    return out.withColumn(name, F.col("_nf_off") + F.col("_nf_local")).drop(
        b, "_nf_val", "_nf_local", "_nf_off"
    )


def global_rank(
    df: DataFrame,
    order: Sequence,
    name: str = "rank",
    partition_by: Sequence[str] = (),
    bucket=None,
    n_buckets: int | None = None,
) -> DataFrame:
    """0-based position of every row in ``order`` (a row_number over the whole table)."""
    return running_total(
        df, order, F.lit(1).cast("long"), name, partition_by, bucket, inclusive=False, n_buckets=n_buckets
    ).withColumn(name, F.col(name).cast("long"))


def rank_within(
    df: DataFrame, keys: Sequence[str], order_col: str, name: str, block: int = 4096
) -> DataFrame:
    """1-based position of each row within ``keys`` by an integer ``order_col``.

    Rows are cut into blocks of ``order_col // block`` so no task ranks more
    than one block of one key; block offsets come from a per-key running sum
    over the (much smaller) table of block sizes.
    """
    blk = "_nf_blk"
    d = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    w = Window.partitionBy(*keys, blk).orderBy(order_col)
    d = d.withColumn("_nf_pos", F.row_number().over(w))
    sizes = d.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_nf_n"))
    wo = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_nf_off", F.coalesce(F.sum("_nf_n").over(wo), F.lit(0))).drop("_nf_n")
    out = d.join(offsets, [*keys, blk])
    return out.withColumn(name, (F.col("_nf_off") + F.col("_nf_pos")).cast("int")).drop(blk, "_nf_pos", "_nf_off")


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    name: str,
    block: int = 4096,
    inclusive: bool = True,
) -> DataFrame:
    """Last non-null ``value_col`` at or before each row (by ``order_col``) within ``keys``.

    Like ``rank_within``, work is cut into blocks: inside a block a window
    finds the latest marker, and a block without one inherits the latest
    marker of earlier blocks from a small per-key table.
    """
    blk = "_nf_blk"
    d = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy(*keys, blk).orderBy(order_col).rowsBetween(*frame)
    d = d.withColumn("_nf_in", F.last(value_col, ignorenulls=True).over(w))
    per_block = d.groupBy(*keys, blk).agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_nf_last")
    )
    wc = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_nf_carry", F.last("_nf_last", ignorenulls=True).over(wc)).drop("_nf_last")
    out = d.join(carry, [*keys, blk])
    return out.withColumn(name, F.coalesce(F.col("_nf_in"), F.col("_nf_carry"))).drop(blk, "_nf_in", "_nf_carry")


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    limit_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join with ``small`` broadcast only when it has at most ``limit_rows`` rows."""
    if small.count() <= limit_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def scalar(df: DataFrame, column: str = None):
    """First column of the first row of a one-row aggregate (a bounded collect)."""
    row = df.first()
    if row is None:
        return None
    return row[column] if column else row[0]
