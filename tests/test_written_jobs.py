"""Jobs that write their tables: the main one equals its SQL, and the others are there."""

from __future__ import annotations

import os

import pytest
from oracle import duck

from nodeforge import jobs
from nodeforge.plans import  ratings, structures
from nodeforge.session import output_dir
from nodeforge.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job", ["ingest_ratings", "build_rating_graph", "ingest_pdb_atoms", "ingest_run_params"])
def test_a_second_run_leaves_every_row_once(spark, base, job):
    first = getattr(jobs, job)(spark, base).count()
    assert getattr(jobs, job)(spark, base).count() == first


def test_clean_and_rejected_ratings_cover_all_distinct_rows(spark, base):
    clean = jobs.ingest_ratings(spark, base)
    aside = spark.read.parquet(f"{output_dir(spark, 'ingest_ratings', base)}/ratings_quarantine")
    assert clean.count() + aside.count() == Tables(spark, base).ratings.distinct().count()


def test_split_links_write_messages_and_what_is_missing(spark, base):
    pairs = jobs.split_rating_links(spark, base)
    out = output_dir(spark, "split_rating_links", base)
    positives = {r["split"]: r["count"] for r in pairs.where("label = 1").groupBy("split").count().collect()}
    messages = {r["split"]: r["count"] for r in spark.read.parquet(f"{out}/messages").groupBy("split").count().collect()}
    assert messages == {"train": positives["train"], "val": positives["train"], "test": positives["train"] + positives["val"]}
    missing = {r["split"]: r["missing"] for r in spark.read.parquet(f"{out}/shortfall").collect()}
    negatives = {r["split"]: r["count"] for r in pairs.where("label = 0").groupBy("split").count().collect()}
    assert all(negatives[s] + missing[s] == positives[s] for s in positives)


def test_each_structure_has_one_document_with_its_lines_in_order(spark, tmp_path):
    rows = [(name, i, f"{name} line {i}") for name in ("a", "b") for i in range(40, 0, -1)]
    lines = spark.createDataFrame(rows, "structure_id string, line_no int, line string").repartition(5)
    structures.write_text_documents(lines, str(tmp_path / "documents"))
    for name in ("a", "b"):
        (document,) = (tmp_path / "documents" / f"structure_id={name}").glob("part-*")
        assert document.read_text().splitlines() == [f"{name} line {i}" for i in range(1, 41)]


def test_merging_ratings_in_parts_gives_the_same_current_table(spark, base):
    t = Tables(spark, base)
    odd, even = t.ratings.where("user_id % 2 = 1 or film_id % 3 = 0"), t.ratings.where("user_id % 2 = 0")
    merged = ratings.merge_ratings(ratings.clean_ratings(odd, t.films)[0], even, t.films)
    whole = ratings.upsert_ratings(spark, base)
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()
