"""Rating streams: exact-repeat removal and late-aware daily counts per film.

Files may arrive in any order, so no row is ever too old to count.  The state
that removes repeats is the table of distinct rows itself: each batch adds a
folder with its rows that no earlier folder holds.  Equal rows have equal
times, so a batch is compared only with stored rows of its own time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeforge.plans.ratings import RATING_COLUMNS
from nodeforge.session import output_dir
from nodeforge.sources.tables import SCHEMAS, read_if_written
from nodeforge.streaming.common import run_until_caught_up, table_stream

LATE_SECONDS = 7 * 24 * 3600


def add_new_rows(batch: DataFrame, batch_id: int, table: str) -> None:
    """Add to ``table`` each distinct rating row of ``batch`` that no earlier batch added.

    A batch has its own folder, which a repeated batch replaces.
    """
    rows = batch.select(*RATING_COLUMNS).distinct()
    seen = read_if_written(batch.sparkSession, table)
    if seen is not None:
        time = F.unix_micros("received_at")  # a number, which no time zone changes on its way
        first, last = batch.agg(F.min(time), F.max(time)).first()
        seen = seen.where((F.col("batch") < batch_id) & (time.isNull() | time.between(F.lit(first), F.lit(last)))).alias("seen")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in RATING_COLUMNS]
        rows = rows.alias("new").join(seen, same, "left_anti")
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def added_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows that a stream added to ``table``."""
    found = read_if_written(spark, table)
    return spark.createDataFrame([], SCHEMAS["ratings"]) if found is None else found.select(*RATING_COLUMNS)


def dedup_ratings_stream(stream: DataFrame, out: str) -> None:
    """Append-only table of distinct rows; the checkpoint makes restarts neither lose nor repeat rows."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: add_new_rows(batch, batch_id, f"{out}/rows"))
    run_until_caught_up(writer, f"{out}/_checkpoint")


def stream_rating_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rating rows emitted once each by a checkpointed stream."""
    out = output_dir(spark, "stream_rating_dedup", base)
    dedup_ratings_stream(table_stream(spark, base, "ratings"), out)
    return added_rows(spark, f"{out}/rows")


STREAM_RATING_DEDUP_SQL = "select distinct * from ratings"


def is_late(max_seconds: int = LATE_SECONDS):
    return (F.unix_micros("received_at") - F.unix_micros("rated_at")) > F.lit(max_seconds * 1_000_000)


def utc_day(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_counts_stream(stream: DataFrame, out: str) -> None:
    """Distinct timed rows split into counted and too-late outputs, one idempotent folder per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_new_rows(batch.where(~is_late()), batch_id, f"{out}/counted")
        add_new_rows(batch.where(is_late()), batch_id, f"{out}/late")

    run_until_caught_up(stream.where(F.col("rated_at").isNotNull()).writeStream.foreachBatch(handle), f"{out}/_checkpoint")


def daily_counts(counted: DataFrame) -> DataFrame:
    """Per (film, UTC day of rating): rows, distinct users and mean of non-null ratings."""
    return counted.groupBy("film_id", utc_day(F.col("rated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("mean_rating")
    )


def stream_film_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per film and day from a stream, rows arriving over seven days late set aside."""
    out = output_dir(spark, "stream_film_daily_counts", base)
    daily_counts_stream(table_stream(spark, base, "ratings"), out)
    return daily_counts(added_rows(spark, f"{out}/counted"))


STREAM_FILM_DAILY_COUNTS_SQL = """
with d as (select distinct * from ratings where rated_at is not null
           and epoch_us(received_at) - epoch_us(rated_at) <= 604800000000)
select film_id, (rated_at at time zone 'UTC')::date as day, count(*) as n_ratings, count(distinct user_id) as n_users,
       avg(rating) as mean_rating
from d group by all
"""
