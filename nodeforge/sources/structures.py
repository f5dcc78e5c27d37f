"""Parsers for structure text stored one line per row: PDB records, GRO atoms, ITP restraints.

Input rows are ``(path, line_no, line)``.  A re-delivered file repeats rows,
so lines are first made distinct on ``(path, line_no)``.  Fixed-width fields
are sliced with 1-based columns, trimmed, and blanks become null.  Anything
that depends on line order (the current MODEL, a file's first or last line,
the current ITP section) uses the blocked per-file helpers of
``nodeforge.operators.ordering``, so one very large file is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodeforge.functions.text import cols, double_field, field, file_name, int_field, strip_cr
from nodeforge.operators.ordering import carry_forward, rank_within

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def file_lines(lines: DataFrame, suffix: str, drop_suffix: str | None = None) -> DataFrame:
    """Distinct lines of files ending ``suffix`` with ``structure_id`` and carriage returns dropped."""
    d = lines.where(F.col("path").endswith(suffix)).dropDuplicates(["path", "line_no"])
    sid = F.regexp_replace(file_name(F.col("path")), f"{suffix.replace('.', '[.]')}$", "")
    if drop_suffix:
        sid = F.regexp_replace(sid, f"{drop_suffix}$", "")
    return d.select("path", "line_no", strip_cr(F.col("line")).alias("line"), sid.alias("structure_id"))


def structure_ids(structure_lines: DataFrame, suffix: str) -> DataFrame:
    """The structures that have a file ending ``suffix``, whatever it holds."""
    files = structure_lines.where(F.col("path").endswith(suffix)).select("path").distinct()
    return files.select(F.regexp_replace(file_name(F.col("path")), f"{suffix.replace('.', '[.]')}$", "").alias("structure_id")).distinct()


def pdb_lines(structure_lines: DataFrame) -> DataFrame:
    """PDB lines with ``record`` (columns 1-6 trimmed) and ``model`` (latest MODEL above, else 1)."""
    d = file_lines(structure_lines, ".pdb").withColumn("record", F.trim(cols(F.col("line"), 1, 6)))
    d = d.withColumn("_model_mark", F.when(F.col("record") == "MODEL", int_field(F.col("line"), 11, 14)))
    d = carry_forward(d, ["path"], "line_no", "_model_mark", "_model")
    return d.withColumn("model", F.coalesce(F.col("_model"), F.lit(1)).cast("int")).drop("_model_mark", "_model")


ATOM_COLUMNS = [
    "structure_id", "line_no", "model", "record", "serial", "name", "alt_loc", "res_name", "chain",
    "res_seq", "icode", "x", "y", "z", "occupancy", "b_factor", "element",
]


def pdb_atom_records(pdb: DataFrame) -> DataFrame:
    """Every ATOM/HETATM record with its fields parsed (unreadable values are null)."""
    line = F.col("line")
    a = pdb.where(F.col("record").isin("ATOM", "HETATM"))
    return a.select(
        "path", "structure_id", "line_no", "model", "record",
        int_field(line, 7, 11).alias("serial"), field(line, 13, 16).alias("name"), field(line, 17, 17).alias("alt_loc"),
        field(line, 18, 20).alias("res_name"), field(line, 22, 22).alias("chain"), int_field(line, 23, 26).alias("res_seq"),
        field(line, 27, 27).alias("icode"), double_field(line, 31, 38).alias("x"), double_field(line, 39, 46).alias("y"),
        double_field(line, 47, 54).alias("z"), double_field(line, 55, 60).alias("occupancy"),
        double_field(line, 61, 66).alias("b_factor"), field(line, 77, 78).alias("element"),
        field(line, 31, 38).alias("x_text"), field(line, 39, 46).alias("y_text"), field(line, 47, 54).alias("z_text"),
    )


def _unreadable_reason():
    absent = lambda c: F.col(c).isNull() | F.isnan(c)
    return (
        F.when(F.col("serial").isNull(), "serial").when(F.col("res_seq").isNull(), "res_seq")
        .when(absent("x"), "x").when(absent("y"), "y").when(absent("z"), "z")
    )


def pdb_atoms(structure_lines: DataFrame, keep_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Atom table and quarantine of unreadable ATOM/HETATM records (path, line_no, reason)."""
    recs = pdb_atom_records(pdb_lines(structure_lines)).withColumn("_bad", _unreadable_reason())
    cols_out = ATOM_COLUMNS + (["x_text", "y_text", "z_text"] if keep_text else [])
    atoms = recs.where(F.col("_bad").isNull()).select(*cols_out)
    quarantine = recs.where(F.col("_bad").isNotNull()).select(
        "path", "line_no", F.concat(F.lit("unreadable "), F.col("_bad")).alias("reason")
    )
    return atoms, quarantine


def pdb_headers(structure_lines: DataFrame) -> DataFrame:
    """One row per PDB file: classification, deposition date, id, title, method and unit cell."""
    p = pdb_lines(structure_lines)
    line, rec, ln = F.col("line"), F.col("record"), F.col("line_no")

    def first(rec_name, value):
        return F.min_by(value, F.when(rec == rec_name, ln))

    yy = cols(line, 58, 59).try_cast("int")
    year = F.when(yy >= 50, yy + 1900).otherwise(yy + 2000)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(cols(line, 54, 56)))
    day = cols(line, 51, 52).try_cast("int")
    date_text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    dep = F.try_to_timestamp(date_text, F.lit("y-M-d")).cast("date")
    title_part = F.when(rec == "TITLE", F.struct(ln.alias("n"), F.trim(F.substring(line, 11, 1 << 20)).alias("t")))
    agg = p.groupBy("structure_id").agg(
        first("HEADER", field(line, 11, 50)).alias("classification"),
        first("HEADER", dep).alias("dep_date"),
        first("HEADER", field(line, 63, 66)).alias("id_code"),
        F.array_sort(F.collect_list(title_part)).alias("_title"),
        first("EXPDTA", field(line, 11, 79)).alias("method"),
        first("CRYST1", double_field(line, 7, 15)).alias("a"),
        first("CRYST1", double_field(line, 16, 24)).alias("b"),
        first("CRYST1", double_field(line, 25, 33)).alias("c"),
        first("CRYST1", field(line, 56, 66)).alias("space_group"),
    )
    title = F.when(F.size("_title") > 0, F.array_join(F.transform("_title", lambda s: s["t"]), " "))
    return agg.select(
        "structure_id", "classification", "dep_date", "id_code", title.alias("title"), "method", "a", "b", "c", "space_group"
    )


def pdb_sequences(structure_lines: DataFrame) -> DataFrame:
    """SEQRES residues: one row per (structure, chain, position) with the declared residue count."""
    p = pdb_lines(structure_lines).where(F.col("record") == "SEQRES")
    line = F.col("line")
    names = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(12)), lambda k: F.trim(F.substring(line, k * 4 + 20, 3))),
        lambda s: s != F.lit(""),
    )
    s = p.select(
        "structure_id", int_field(line, 8, 10).alias("serial"), field(line, 12, 12).alias("chain"),
        int_field(line, 14, 17).alias("n_res"), F.posexplode(names).alias("k", "res_name"),
    )
    pos = (F.lit(13) * (F.col("serial") - 1) + F.col("k") + 1).cast("int")
    return s.select("structure_id", "chain", pos.alias("position"), "res_name", "n_res")


def pdb_annotations(structure_lines: DataFrame) -> DataFrame:
    """HELIX, SHEET and SSBOND records as residue ranges or pairs with a value."""
    p = pdb_lines(structure_lines)
    line, rec = F.col("line"), F.col("record")
    layouts = {
        "HELIX": ("helix", (20, 20), (22, 25), (32, 32), (34, 37), (72, 76)),
        "SHEET": ("sheet", (22, 22), (23, 26), (33, 33), (34, 37), (39, 40)),
        "SSBOND": ("ssbond", (16, 16), (18, 21), (30, 30), (32, 35), (74, 78)),
    }

    def pick(i, conv):
        expr = None
        for r, spec in layouts.items():
            a, b = spec[i]
            v = conv(line, a, b)
            expr = F.when(rec == r, v) if expr is None else expr.when(rec == r, v)
        return expr

    kind = None
    for r, spec in layouts.items():
        kind = F.when(rec == r, F.lit(spec[0])) if kind is None else kind.when(rec == r, F.lit(spec[0]))
    return p.where(rec.isin(*layouts)).select(
        "structure_id", "line_no", kind.alias("kind"), pick(1, field).alias("chain1"), pick(2, int_field).alias("res1"),
        pick(3, field).alias("chain2"), pick(4, int_field).alias("res2"), pick(5, double_field).alias("value"),
    )


GRO_COLUMNS = ["structure_id", "atom_index", "res_seq", "res_name", "name", "serial", "x", "y", "z", "lx", "ly", "lz", "declared"]


def gro_files(structure_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """GRO atoms (with the file's box and declared count) and the per-file header table."""
    d = file_lines(structure_lines, ".gro")
    d = rank_within(d, ["path"], "line_no", "pos")
    line = F.col("line")
    per_file = d.groupBy("path", "structure_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by(line, F.when(F.col("pos") == 1, F.col("line_no"))).alias("title"),
        F.min_by(line, F.when(F.col("pos") == 2, F.col("line_no"))).alias("_count"),
        F.max_by(line, F.col("line_no")).alias("_box"),
    )
    box = F.split(F.trim(F.col("_box")), r"\s+")
    files = per_file.select(
        "path", "structure_id", "n_lines", "title", F.trim(F.col("_count")).try_cast("int").alias("declared"),
        F.get(box, 0).try_cast("double").alias("lx"), F.get(box, 1).try_cast("double").alias("ly"),
        F.get(box, 2).try_cast("double").alias("lz"),
    )
    body = d.join(files.select("path", "n_lines"), "path").where((F.col("pos") >= 3) & (F.col("pos") < F.col("n_lines")))
    atoms = body.select(
        "path", "structure_id", (F.col("pos") - 2).cast("int").alias("atom_index"),
        int_field(line, 1, 5).alias("res_seq"), field(line, 6, 10).alias("res_name"), field(line, 11, 15).alias("name"),
        int_field(line, 16, 20).alias("serial"), double_field(line, 21, 28).alias("x"), double_field(line, 29, 36).alias("y"),
        double_field(line, 37, 44).alias("z"),
    )
    atoms = atoms.join(files.select("path", "lx", "ly", "lz", "declared"), "path")
    return atoms.select(*GRO_COLUMNS), files


def gro_atoms(structure_lines: DataFrame) -> DataFrame:
    return gro_files(structure_lines)[0]


def itp_restraints(structure_lines: DataFrame) -> DataFrame:
    """Rows of ``[ position_restraints ]`` sections: serial, funct and force constants."""
    d = file_lines(structure_lines, ".itp", drop_suffix="_posre")
    text = F.trim(F.regexp_replace(F.col("line"), ";.*$", ""))
    d = d.withColumn("text", text).where(F.col("text") != "")
    header = F.regexp_extract(F.col("text"), r"^\[\s*(.*?)\s*\]$", 1)
    d = d.withColumn("_sec_mark", F.when(F.col("text").rlike(r"^\[.*\]$"), header))
    d = carry_forward(d, ["path"], "line_no", "_sec_mark", "section")
    rows = d.where((F.col("section") == "position_restraints") & F.col("_sec_mark").isNull())
    parts = F.split(F.col("text"), r"\s+")
    out = rows.select(
        "structure_id", F.get(parts, 0).try_cast("int").alias("serial"), F.get(parts, 1).try_cast("int").alias("funct"),
        F.get(parts, 2).try_cast("double").alias("fx"), F.get(parts, 3).try_cast("double").alias("fy"),
        F.get(parts, 4).try_cast("double").alias("fz"),
    )
    return out.where(F.col("serial").isNotNull())
