"""Streams over folders whose files come in any order, and inputs at the edges."""

import time
from datetime import datetime, timedelta
from pathlib import Path
from nodeforge.session import output_dir
from nodeforge.sources.structures import pdb_atoms
from nodeforge.sources.tables import SCHEMAS, read_if_written
from nodeforge.streaming.ratings import add_new_rows, added_rows, stream_film_daily_counts, stream_rating_dedup


def test_rating_streams_read_every_row_of_a_folder_newest_first(spark, tmp_path):
    start = datetime(2020, 1, 1)
    rows = [(i % 9, i % 5, 3.0, start + timedelta(days=i), start + timedelta(days=i)) for i in range(120)]
    for k in (2, 1, 0):  # the newest file is written first
        part = spark.createDataFrame(rows[40 * k : 40 * k + 40] + rows[:3], SCHEMAS["ratings"])
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "ratings.parquet"))
    assert sorted(map(tuple, stream_rating_dedup(spark, str(tmp_path)).collect())) == sorted(rows)
    assert sum(r.n_ratings for r in stream_film_daily_counts(spark, str(tmp_path)).collect()) == len(rows)


def test_a_table_never_written_reads_as_none(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None


def test_coordinates_that_are_no_numbers_are_set_aside(spark):
    line = "ATOM      1  CA  ALA A   1    {:>8}   2.000   3.000  1.00  0.00           C"
    lines = spark.createDataFrame([("incoming/pdb/x.pdb", i, line.format(x)) for i, x in enumerate(["1.000", "NaN", "********"])], SCHEMAS["structure_lines"])
    atoms, aside = pdb_atoms(lines)
    assert atoms.count() == 1 and sorted(r.reason for r in aside.collect()) == ["unreadable x"] * 2


def test_a_stream_takes_up_new_files_where_it_stopped(spark, tmp_path):
    start = datetime(2020, 1, 1)
    rows = [(i % 9, i % 5, 3.0, start + timedelta(days=i), start + timedelta(days=i)) for i in range(60)]
    for seen in (40, 60):  # the second file repeats some rows of the first
        part = spark.createDataFrame(rows[max(0, seen - 40) : seen], SCHEMAS["ratings"])
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "ratings.parquet"))
        assert sorted(map(tuple, stream_rating_dedup(spark, str(tmp_path)).collect())) == sorted(rows[:seen])
        assert sum(r.n_ratings for r in stream_film_daily_counts(spark, str(tmp_path)).collect()) == seen


def written_in_three_files(spark, folder, name, rows):
    for k in range(3):
        spark.createDataFrame(rows[k::3], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def batches_of(job, spark, folder):
    """Number of batches that the stream of ``job`` needed for the tables of ``folder``."""
    return len(list(Path(output_dir(spark, job, str(folder)), "_checkpoint", "commits").glob("[0-9]*")))


def test_daily_counts_take_all_new_files_in_one_batch(spark, tmp_path):
    day = datetime(2020, 1, 1)
    written_in_three_files(spark, tmp_path, "ratings", [(i, 1 + i, 3.0, day, day) for i in range(9)])
    assert stream_film_daily_counts(spark, str(tmp_path)).count() == 9
    assert batches_of("stream_film_daily_counts", spark, tmp_path) == 1


def test_distinct_ratings_take_all_new_files_in_one_batch(spark, tmp_path):
    day = datetime(2020, 1, 1)
    written_in_three_files(spark, tmp_path, "ratings", [(i, 1 + i, 3.0, day, day) for i in range(9)])
    assert stream_rating_dedup(spark, str(tmp_path)).count() == 9
    assert batches_of("stream_rating_dedup", spark, tmp_path) == 1


def test_a_repeated_batch_of_ratings_neither_loses_nor_repeats_rows(spark, tmp_path):
    day, table = datetime(2020, 1, 1), str(tmp_path / "rows")
    first = [(1, 1, 3.0, day, day), (1, 1, None, None, day), (1, 1, 3.0, day, day)]
    second = [(1, 1, None, None, day), (2, 1, 4.0, day, day + timedelta(days=1)), (2, 1, 4.0, day, None)]
    for batch_id, rows in [(0, first), (1, second), (1, second), (2, second)]:
        add_new_rows(spark.createDataFrame(rows, SCHEMAS["ratings"]), batch_id, table)
    assert sorted(map(str, added_rows(spark, table).collect())) == sorted(map(str, spark.createDataFrame({*first, *second}, SCHEMAS["ratings"]).collect()))


def test_repeated_ratings_are_found_in_the_hour_that_clocks_repeat(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        # 02:30 in Berlin, before and after the clocks went back
        rows = spark.sql("select 1L user_id, id film_id, 3D rating, t rated_at, t received_at from (select id, timestamp_seconds(1603585800 + 3600 * id) t from range(2))")
        for batch_id in (0, 1):
            add_new_rows(rows, batch_id, str(tmp_path / "rows"))
        assert added_rows(spark, str(tmp_path / "rows")).count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()
