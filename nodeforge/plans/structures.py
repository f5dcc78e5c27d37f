"""Molecular structure jobs over a corpus of PDB, GRO and ITP files stored as text lines.

Raw structures (PDB, angstrom) are parsed into atoms, headers, sequences and
annotations; prepared structures (GRO, nanometre) into atoms with their box;
restraint files (ITP) into restraint rows.  The jobs clean, convert, centre,
compare and summarise every structure of the corpus in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeforge.functions.text import cols, field, int_field
from nodeforge.operators import molecules as Mol
from nodeforge.operators.ordering import rank_within
from nodeforge.sources import structures as S
from nodeforge.sources.tables import Tables, rewritten


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).structure_lines


# ---------------------------------------------------------------- ingestion


def ingest_pdb_atoms(spark: SparkSession, base: str) -> DataFrame:
    """Readable ATOM and HETATM records of every raw structure file."""
    return S.pdb_atoms(_lines(spark, base))[0]


def merge_atoms(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert keyed by (structure_id, line_no): incoming rows replace stored ones, never duplicate."""
    keep = current.join(incoming.select("structure_id", "line_no"), ["structure_id", "line_no"], "left_anti")
    return keep.unionByName(incoming)


def write_pdb_atoms(spark: SparkSession, base: str, out: str) -> None:
    """Write the atom table and the quarantine; a rerun overwrites, so re-deliveries add nothing."""
    atoms, quarantine = S.pdb_atoms(_lines(spark, base))
    atoms.write.mode("overwrite").parquet(f"{out}/atoms")
    quarantine.write.mode("overwrite").parquet(f"{out}/atoms_quarantine")


def _f(a, b):
    return f"nullif(trim(substr(line, {a}, {b - a + 1})), '')"


def _i(a, b):
    return f"try_cast({_f(a, b)} as integer)"


def _d(a, b):
    return f"try_cast({_f(a, b)} as double)"


PDB_LINES_SQL = f"""
select path, line_no, line, structure_id, record,
  coalesce(last_value(case when record = 'MODEL' then {_i(11, 14)} end ignore nulls)
           over (partition by path order by line_no rows between unbounded preceding and current row), 1)::int as model
from (select path, line_no, line, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '[.]pdb$', '') as structure_id,
             trim(substr(line, 1, 6)) as record
      from (select distinct path, line_no, regexp_replace(line, '\\r$', '') as line from structure_lines where path like '%.pdb'))
"""

ATOM_RECORDS_SQL = f"""
select structure_id, line_no, model, record, {_i(7, 11)} as serial, {_f(13, 16)} as name, {_f(17, 17)} as alt_loc,
  {_f(18, 20)} as res_name, {_f(22, 22)} as chain, {_i(23, 26)} as res_seq, {_f(27, 27)} as icode,
  {_d(31, 38)} as x, {_d(39, 46)} as y, {_d(47, 54)} as z, {_d(55, 60)} as occupancy, {_d(61, 66)} as b_factor,
  {_f(77, 78)} as element, {_f(31, 38)} as x_text, {_f(39, 46)} as y_text, {_f(47, 54)} as z_text
from ({PDB_LINES_SQL}) where record in ('ATOM', 'HETATM')
"""

ATOMS_SQL = f"""
select * exclude (x_text, y_text, z_text) from ({ATOM_RECORDS_SQL})
where serial is not null and res_seq is not null and x is not null and y is not null and z is not null
"""

INGEST_PDB_ATOMS_SQL = ATOMS_SQL

STREAM_ATOMS_SQL = f"""
select structure_id, line_no, model, record, serial, name, res_name, chain, res_seq, x, y, z from ({ATOMS_SQL})
"""


def ingest_pdb_headers(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per raw structure file."""
    return S.pdb_headers(_lines(spark, base))


INGEST_PDB_HEADERS_SQL = f"""
with p as ({PDB_LINES_SQL}),
h as (select structure_id, arg_min({_f(11, 50)}, line_no) as classification, arg_min(line, line_no) as hl,
             arg_min({_f(63, 66)}, line_no) as id_code from p where record = 'HEADER' group by structure_id),
t as (select structure_id, string_agg(trim(substr(line, 11)), ' ' order by line_no) as title from p where record = 'TITLE' group by structure_id),
e as (select structure_id, arg_min({_f(11, 79)}, line_no) as method from p where record = 'EXPDTA' group by structure_id),
c as (select structure_id, arg_min({_d(7, 15)}, line_no) as a, arg_min({_d(16, 24)}, line_no) as b, arg_min({_d(25, 33)}, line_no) as c,
             arg_min({_f(56, 66)}, line_no) as space_group from p where record = 'CRYST1' group by structure_id),
ids as (select distinct structure_id from p)
select ids.structure_id, h.classification,
  try_cast(printf('%04d-%02d-%02d',
      case when try_cast(substr(h.hl, 58, 2) as int) >= 50 then 1900 else 2000 end + try_cast(substr(h.hl, 58, 2) as int),
      list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(h.hl, 54, 3))),
      try_cast(substr(h.hl, 51, 2) as int)) as date) as dep_date,
  h.id_code, t.title, e.method, c.a, c.b, c.c, c.space_group
from ids left join h using (structure_id) left join t using (structure_id) left join e using (structure_id) left join c using (structure_id)
"""


def ingest_pdb_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Declared residue sequences, one row per residue position per chain."""
    return S.pdb_sequences(_lines(spark, base))


INGEST_PDB_SEQUENCES_SQL = f"""
with s as (select structure_id, {_i(8, 10)} as serial, {_f(12, 12)} as chain, {_i(14, 17)} as n_res,
                  list_filter(list_transform(range(13), lambda k: trim(substr(line, 20 + 4 * k, 3))), lambda x: x <> '') as names
           from ({PDB_LINES_SQL}) where record = 'SEQRES')
select structure_id, chain, (13 * (serial - 1) + k)::int as position, names[k] as res_name, n_res
from s, range(1, 14) r(k) where k <= len(names)
"""


def ingest_pdb_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Declared helix and strand ranges and disulfide bonds of every structure."""
    return S.pdb_annotations(_lines(spark, base))


ANNOTATIONS_SQL = f"""
select structure_id, line_no, 'helix' as kind, {_f(20, 20)} as chain1, {_i(22, 25)} as res1, {_f(32, 32)} as chain2,
       {_i(34, 37)} as res2, {_d(72, 76)} as value from ({PDB_LINES_SQL}) where record = 'HELIX'
union all
select structure_id, line_no, 'sheet', {_f(22, 22)}, {_i(23, 26)}, {_f(33, 33)}, {_i(34, 37)}, {_d(39, 40)}
from ({PDB_LINES_SQL}) where record = 'SHEET'
union all
select structure_id, line_no, 'ssbond', {_f(16, 16)}, {_i(18, 21)}, {_f(30, 30)}, {_i(32, 35)}, {_d(74, 78)}
from ({PDB_LINES_SQL}) where record = 'SSBOND'
"""

INGEST_PDB_ANNOTATIONS_SQL = ANNOTATIONS_SQL


def ingest_gro_structures(spark: SparkSession, base: str) -> DataFrame:
    """Prepared structure atoms in nanometres with the file's box and declared count."""
    return S.gro_atoms(_lines(spark, base))


def write_gro_structures(spark: SparkSession, base: str, out: str) -> None:
    atoms, files = S.gro_files(_lines(spark, base))
    atoms = rewritten(atoms, f"{out}/gro_atoms")
    files.write.mode("overwrite").parquet(f"{out}/gro_boxes")
    counted = atoms.groupBy("structure_id").agg(F.count(F.lit(1)).alias("present"))
    files.join(counted, "structure_id", "left").where(
        ~F.col("declared").eqNullSafe(F.coalesce("present", F.lit(0)))
    ).write.mode("overwrite").parquet(f"{out}/gro_count_mismatch")


GRO_SQL = f"""
with l as (select path, line_no, regexp_replace(line, '\\r$', '') as line,
                  regexp_replace(regexp_extract(path, '([^/]*)$', 1), '[.]gro$', '') as structure_id,
                  row_number() over (partition by path order by line_no) as pos, count(*) over (partition by path) as n
           from (select distinct path, line_no, line from structure_lines where path like '%.gro')),
f as (select path, any_value(case when pos = 2 then try_cast(trim(line) as int) end) as declared,
             any_value(case when pos = n then string_split_regex(trim(line), '\\s+') end) as box from l group by path)
select structure_id, (pos - 2)::int as atom_index, {_i(1, 5)} as res_seq, {_f(6, 10)} as res_name, {_f(11, 15)} as name,
  {_i(16, 20)} as serial, {_d(21, 28)} as x, {_d(29, 36)} as y, {_d(37, 44)} as z,
  try_cast(f.box[1] as double) as lx, try_cast(f.box[2] as double) as ly, try_cast(f.box[3] as double) as lz, f.declared
from l join f using (path) where pos >= 3 and pos < n
"""

INGEST_GRO_STRUCTURES_SQL = GRO_SQL


def ingest_restraints(spark: SparkSession, base: str) -> DataFrame:
    """Position restraint rows of every restraint file."""
    return S.itp_restraints(_lines(spark, base))


INGEST_RESTRAINTS_SQL = """
with l as (select path, line_no, trim(regexp_replace(regexp_replace(line, '\\r$', ''), ';.*$', '')) as text,
                  regexp_replace(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '[.]itp$', ''), '_posre$', '') as structure_id
           from (select distinct path, line_no, line from structure_lines where path like '%.itp')),
s as (select *, case when regexp_matches(text, '^\\[.*\\]$') then regexp_extract(text, '^\\[\\s*(.*?)\\s*\\]$', 1) end as mark
      from l where text <> ''),
c as (select *, last_value(mark ignore nulls) over (partition by path order by line_no rows between unbounded preceding and current row) as section from s),
p as (select structure_id, string_split_regex(text, '\\s+') as parts from c where section = 'position_restraints' and mark is null)
select structure_id, try_cast(parts[1] as int) as serial, try_cast(parts[2] as int) as funct,
  try_cast(parts[3] as double) as fx, try_cast(parts[4] as double) as fy, try_cast(parts[5] as double) as fz
from p where try_cast(parts[1] as int) is not null
"""


# ---------------------------------------------------------------- cleaning and conversion


def strip_waters(spark: SparkSession, base: str) -> DataFrame:
    """Every atom except crystal water (res_name 'HOH')."""
    atoms = ingest_pdb_atoms(spark, base)
    return Mol.strip_residues(atoms).select("structure_id", "line_no", "model", "serial", "name", "res_name", "chain", "res_seq")


STRIP_WATERS_SQL = f"""
select structure_id, line_no, model, serial, name, res_name, chain, res_seq from ({ATOMS_SQL})
where res_name is distinct from 'HOH'
"""


def converted_atoms(atoms_with_text: DataFrame) -> DataFrame:
    """Atoms with nanometre decimals rounded half up and the naming lookup applied."""
    return atoms_with_text.select(
        "structure_id", "line_no", "model", Mol.rename_atoms(F.col("name"), F.col("res_name")).alias("name"), "res_name",
        "chain", "res_seq", "alt_loc", "record",
        Mol.angstrom_text_to_nm(F.col("x_text")).alias("x_nm"), Mol.angstrom_text_to_nm(F.col("y_text")).alias("y_nm"),
        Mol.angstrom_text_to_nm(F.col("z_text")).alias("z_nm"),
    )


def convert_to_nm(spark: SparkSession, base: str) -> DataFrame:
    """Atom coordinates converted from angstrom to nanometre (3 places, half up), names mapped."""
    atoms = S.pdb_atoms(_lines(spark, base), keep_text=True)[0]
    return converted_atoms(atoms).select(
        "structure_id", "line_no", "model", "name", "res_name", "chain", "res_seq", "x_nm", "y_nm", "z_nm"
    )


_NM = "round(try_cast({c} as decimal(12,3)) * 0.1::decimal(2,1), 3)::decimal(8,3)"

CONVERT_TO_NM_SQL = f"""
select structure_id, line_no, model, case when res_name = 'ILE' and name = 'CD1' then 'CD' else name end as name,
  res_name, chain, res_seq, {_NM.format(c='x_text')} as x_nm, {_NM.format(c='y_text')} as y_nm, {_NM.format(c='z_text')} as z_nm
from ({ATOM_RECORDS_SQL})
where serial is not null and res_seq is not null and x is not null and y is not null and z is not null
"""


def heavy_atom_restraints(spark: SparkSession, base: str, k: float = 1000.0) -> DataFrame:
    """One position restraint per non-hydrogen atom of each prepared structure."""
    g = S.gro_atoms(_lines(spark, base))
    return g.where(~Mol.is_hydrogen(F.col("name"))).select(
        "structure_id", F.col("atom_index").alias("serial"), F.lit(1).alias("funct"),
        F.lit(k).alias("fx"), F.lit(k).alias("fy"), F.lit(k).alias("fz"),
    )


def restraint_lines(restraints: DataFrame) -> DataFrame:
    """Restraint file text per structure: header lines then one row per restraint."""
    body = restraints.select(
        "structure_id", F.col("serial").alias("_o"),
        F.format_string("%6d%6d%10.0f%10.0f%10.0f", "serial", "funct", "fx", "fy", "fz").alias("line"),
    )
    ids = restraints.select("structure_id").distinct()
    head = ids.select("structure_id", F.lit(-1).alias("_o"), F.lit("[ position_restraints ]").alias("line")).unionByName(
        ids.select("structure_id", F.lit(-2).alias("_o"), F.lit("; atom  type      fx      fy      fz").alias("line")))
    return head.unionByName(body)


def write_restraints(restraints: DataFrame, out: str) -> None:
    """Write one restraint text file per structure (a folder per structure id)."""
    lines = restraint_lines(restraints)
    lines.repartition("structure_id").sortWithinPartitions("structure_id", F.col("_o").asc()).select(
        "structure_id", "line").write.mode("overwrite").partitionBy("structure_id").text(out)


HEAVY_ATOM_RESTRAINTS_SQL = f"""
select structure_id, atom_index as serial, 1 as funct, 1000.0 as fx, 1000.0 as fy, 1000.0 as fz
from ({GRO_SQL}) where not coalesce(starts_with(trim(name), 'H'), false)
"""


# ---------------------------------------------------------------- geometry


def structure_extent(spark: SparkSession, base: str) -> DataFrame:
    """Centroid, bounds and diameter of every prepared structure."""
    return Mol.extent(S.gro_atoms(_lines(spark, base)))


EXTENT_COLUMNS = "n_atoms, cx, cy, cz, min_x, max_x, min_y, max_y, min_z, max_z"

STRUCTURE_EXTENT_SQL = f"""
with a as (select * from ({GRO_SQL}) where x is not null and y is not null and z is not null),
s as (select structure_id, count(*) as n_atoms, avg(x) cx, avg(y) cy, avg(z) cz, min(x) min_x, max(x) max_x,
             min(y) min_y, max(y) max_y, min(z) min_z, max(z) max_z from a group by structure_id),
d as (select p.structure_id, max(sqrt((p.x - q.x)^2 + (p.y - q.y)^2 + (p.z - q.z)^2)) as diameter
      from a p join a q on p.structure_id = q.structure_id and p.atom_index <= q.atom_index group by p.structure_id)
select s.*, d.diameter from s join d using (structure_id)
"""


def centred_gro(spark: SparkSession, base: str) -> DataFrame:
    return Mol.center_in_box(S.gro_atoms(_lines(spark, base)))


def center_in_box(spark: SparkSession, base: str) -> DataFrame:
    """Every prepared structure centred in a cubic box with a 1.2 nm margin."""
    return centred_gro(spark, base).select("structure_id", "atom_index", "x", "y", "z", "side")


CENTER_IN_BOX_SQL = f"""
with a as (select * from ({GRO_SQL}) where x is not null and y is not null and z is not null),
e as ({STRUCTURE_EXTENT_SQL.replace('with a as', 'with a0 as').replace('from a ', 'from a0 ').replace('from a p join a q', 'from a0 p join a0 q')})
select a.structure_id, a.atom_index, a.x + (e.diameter + 2.4) / 2 - e.cx as x, a.y + (e.diameter + 2.4) / 2 - e.cy as y,
       a.z + (e.diameter + 2.4) / 2 - e.cz as z, e.diameter + 2.4 as side
from a join e using (structure_id)
"""


def neighbor_pairs(spark: SparkSession, base: str, cutoff: float = 1.0) -> DataFrame:
    """Atom pairs of each prepared structure closer than 1.0 nm under the periodic box."""
    g = S.gro_atoms(_lines(spark, base))
    p = Mol.grid_pairs(g, ["structure_id"], "atom_index", cutoff, box=["lx", "ly", "lz"])
    return p.select("structure_id", F.col("i").alias("atom_i"), F.col("j").alias("atom_j"), "distance")


def _mi(axis, L):
    return f"((q.{axis} - p.{axis}) - p.{L} * round((q.{axis} - p.{axis}) / p.{L}))"


NEIGHBOR_PAIRS_SQL = f"""
with a as (select * from ({GRO_SQL}) where x is not null and y is not null and z is not null)
select * from (
  select p.structure_id, p.atom_index as atom_i, q.atom_index as atom_j,
         sqrt({_mi('x', 'lx')}^2 + {_mi('y', 'ly')}^2 + {_mi('z', 'lz')}^2) as distance
  from a p join a q on p.structure_id = q.structure_id and p.atom_index < q.atom_index)
where distance < 1.0
"""


def annotated_residues(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return Mol.annotate_residues(S.pdb_atoms(lines)[0], S.pdb_annotations(lines))


def annotate_residues(spark: SparkSession, base: str) -> DataFrame:
    """Every observed residue tagged helix, sheet or coil."""
    return annotated_residues(spark, base)


RESIDUES_SQL = f"""
with ca as (select * from ({ATOMS_SQL}) where record = 'ATOM' and name = 'CA' and model = 1),
r as (select structure_id, chain, res_seq, arg_min(res_name, line_no) as res_name from ca group by all),
an as ({ANNOTATIONS_SQL}),
cov as (select r.structure_id, r.chain, r.res_seq,
               max(case when an.kind = 'helix' then 1 else 0 end) as hh, max(case when an.kind = 'sheet' then 1 else 0 end) as ss
        from r join an on an.structure_id = r.structure_id and an.chain1 = r.chain and r.res_seq between an.res1 and an.res2
        where an.kind in ('helix', 'sheet') group by all)
select r.structure_id, r.chain, r.res_seq, r.res_name,
  case when cov.hh = 1 then 'helix' when cov.ss = 1 then 'sheet' else 'coil' end as ss
from r left join cov using (structure_id, chain, res_seq)
"""

ANNOTATE_RESIDUES_SQL = RESIDUES_SQL


def disulfide_report(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Close SG pairs with a declared flag, and declared bonds that have no close pair."""
    lines = _lines(spark, base)
    atoms, ann = S.pdb_atoms(lines)[0], S.pdb_annotations(lines)
    found = Mol.disulfide_pairs(atoms)
    decl = Mol.declared_bonds(ann).withColumn("declared", F.lit(True))
    keys = ["structure_id", "chain1", "res1", "chain2", "res2"]
    cond = [found[k].eqNullSafe(decl[k]) for k in keys]
    j = found.join(decl, cond, "left").select(*[found[k] for k in keys], "length", F.coalesce(decl["declared"], F.lit(False)).alias("declared"))
    missing = decl.join(found, cond, "left_anti").drop("declared")
    return j, missing


def disulfide_bonds(spark: SparkSession, base: str) -> DataFrame:
    """Close cysteine sulphur pairs, flagged when declared by an SSBOND record."""
    return disulfide_report(spark, base)[0]


DISULFIDE_BONDS_SQL = f"""
with sg as (select * from ({ATOMS_SQL}) where model = 1 and (alt_loc is null or alt_loc = 'A') and res_name = 'CYS' and name = 'SG'),
p as (select a.structure_id, a.chain c1, a.res_seq r1, b.chain c2, b.res_seq r2,
             sqrt((a.x - b.x)^2 + (a.y - b.y)^2 + (a.z - b.z)^2) as d
      from sg a join sg b on a.structure_id = b.structure_id and a.line_no < b.line_no
      where not (a.chain is not distinct from b.chain and a.res_seq = b.res_seq)),
o as (select structure_id,
        case when coalesce(c1, '') > coalesce(c2, '') or (coalesce(c1, '') = coalesce(c2, '') and r1 > r2) then c2 else c1 end as chain1,
        case when coalesce(c1, '') > coalesce(c2, '') or (coalesce(c1, '') = coalesce(c2, '') and r1 > r2) then r2 else r1 end as res1,
        case when coalesce(c1, '') > coalesce(c2, '') or (coalesce(c1, '') = coalesce(c2, '') and r1 > r2) then c1 else c2 end as chain2,
        case when coalesce(c1, '') > coalesce(c2, '') or (coalesce(c1, '') = coalesce(c2, '') and r1 > r2) then r1 else r2 end as res2,
        d from p where d <= 2.5),
f as (select structure_id, chain1, res1, chain2, res2, min(d) as length from o group by all),
s as (select * from ({ANNOTATIONS_SQL}) where kind = 'ssbond')
select f.*, exists (select 1 from s where s.structure_id = f.structure_id and
   ((s.chain1 is not distinct from f.chain1 and s.res1 = f.res1 and s.chain2 is not distinct from f.chain2 and s.res2 = f.res2) or
    (s.chain1 is not distinct from f.chain2 and s.res1 = f.res2 and s.chain2 is not distinct from f.chain1 and s.res2 = f.res1))) as declared
from f
"""


def diff_structures(spark: SparkSession, base: str, tol_nm: float = 0.0015) -> DataFrame:
    """Raw versus prepared atoms per structure: added, removed, moved or unchanged."""
    lines = _lines(spark, base)
    atoms = S.pdb_atoms(lines)[0]
    gro = S.gro_atoms(lines)
    both = S.structure_ids(lines, ".pdb").join(S.structure_ids(lines, ".gro"), "structure_id")
    raw = atoms.where((F.col("record") == "ATOM") & (F.col("model") == 1) & (F.col("alt_loc").isNull() | (F.col("alt_loc") == "A")))
    raw = raw.join(both, "structure_id", "left_semi").select(
        "structure_id", "res_seq", "name", "line_no", (F.col("x") / 10).alias("x"), (F.col("y") / 10).alias("y"), (F.col("z") / 10).alias("z"))
    raw = Mol.first_by_line(raw, ["structure_id", "res_seq", "name"], "line_no")
    prep = gro.join(both, "structure_id", "left_semi").select("structure_id", "res_seq", "name", "atom_index", "x", "y", "z")
    prep = Mol.first_by_line(prep, ["structure_id", "res_seq", "name"], "atom_index")
    r = raw.select("structure_id", "res_seq", "name", F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("z").alias("rz"), F.lit(True).alias("_r"))
    p = prep.select("structure_id", "res_seq", "name", F.col("x").alias("px"), F.col("y").alias("py"), F.col("z").alias("pz"), F.lit(True).alias("_p"))
    j = r.join(p, ["structure_id", "res_seq", "name"], "full_outer")
    dx, dy, dz = F.col("px") - F.col("rx"), F.col("py") - F.col("ry"), F.col("pz") - F.col("rz")
    biggest = F.greatest(F.abs(dx), F.abs(dy), F.abs(dz))
    status = (
        F.when(F.col("_p").isNull(), "removed").when(F.col("_r").isNull(), "added")
        .when(biggest > tol_nm, "moved").otherwise("same")
    )
    shift = F.when(F.col("_p").isNotNull() & F.col("_r").isNotNull(), F.sqrt(dx * dx + dy * dy + dz * dz))
    return j.select("structure_id", "res_seq", "name", status.alias("status"), shift.alias("shift"))


DIFF_STRUCTURES_SQL = f"""
with g as ({GRO_SQL}), a as ({ATOMS_SQL}),
files as (select distinct regexp_extract(path, '([^/]*)[.](pdb|gro)$', 1) as structure_id, right(path, 4) as suffix
          from structure_lines where path like '%.pdb' or path like '%.gro'),
both_ids as (select structure_id from files group by structure_id having count(*) = 2),
r as (select structure_id, res_seq, name, arg_min(x / 10, line_no) as rx, arg_min(y / 10, line_no) as ry, arg_min(z / 10, line_no) as rz
      from a where record = 'ATOM' and model = 1 and (alt_loc is null or alt_loc = 'A') and structure_id in (select * from both_ids)
      group by all),
p as (select structure_id, res_seq, name, arg_min(x, atom_index) as px, arg_min(y, atom_index) as py, arg_min(z, atom_index) as pz
      from g where structure_id in (select * from both_ids) group by all),
j as (select coalesce(r.structure_id, p.structure_id) as structure_id, coalesce(r.res_seq, p.res_seq) as res_seq,
             coalesce(r.name, p.name) as name, r.rx, r.ry, r.rz, p.px, p.py, p.pz, r.structure_id is not null as hr,
             p.structure_id is not null as hp
      from r full outer join p on r.structure_id = p.structure_id and r.res_seq = p.res_seq and r.name = p.name)
select structure_id, res_seq, name,
  case when not hp then 'removed' when not hr then 'added'
       when greatest(abs(px - rx), abs(py - ry), abs(pz - rz)) > 0.0015 then 'moved' else 'same' end as status,
  case when hp and hr then sqrt((px - rx)^2 + (py - ry)^2 + (pz - rz)^2) end as shift
from j
"""


# ---------------------------------------------------------------- audits and summaries


def audit_structures(spark: SparkSession, base: str) -> DataFrame:
    """Each raw structure checked against its own declared atom total, residues and END record."""
    p = S.pdb_lines(_lines(spark, base))
    recs = S.pdb_atom_records(p).where(F.col("model") == 1)
    line, rec = F.col("line"), F.col("record")
    per_file = p.groupBy("structure_id").agg(
        F.min_by(int_field(line, 51, 55), F.when(rec == "MASTER", F.col("line_no"))).alias("declared_atoms"),
        F.max(F.when(rec == "END", 1).otherwise(0)).alias("_end"),
    )
    counts = recs.groupBy("structure_id").agg(
        F.count(F.lit(1)).alias("counted_atoms"),
        F.count_distinct(F.when(F.col("res_name") == "HOH", F.struct("chain", "res_seq"))).alias("waters"),
        F.count_distinct(F.when(rec == "ATOM", F.struct("chain", "res_seq"))).alias("observed_residues"),
    )
    seq = p.where(rec == "SEQRES").select("structure_id", field(line, 12, 12).alias("chain"), "line_no",
                                            int_field(line, 14, 17).alias("n_res"))
    seq = Mol.first_by_line(seq, ["structure_id", "chain"]).groupBy("structure_id").agg(F.sum("n_res").alias("seqres_residues"))
    out = per_file.join(counts, "structure_id", "left").join(seq, "structure_id", "left")
    counted = F.coalesce("counted_atoms", F.lit(0))
    return out.select(
        "structure_id", F.col("declared_atoms").cast("int"), counted.alias("counted_atoms"),
        F.coalesce("waters", F.lit(0)).alias("waters"), F.coalesce("seqres_residues", F.lit(0)).cast("long").alias("seqres_residues"),
        F.coalesce("observed_residues", F.lit(0)).alias("observed_residues"), (F.col("_end") == 1).alias("has_end"),
        F.coalesce(F.col("declared_atoms") == counted, F.lit(False)).alias("matches"),
    )


AUDIT_STRUCTURES_SQL = f"""
with p as ({PDB_LINES_SQL}),
r as (select * from ({ATOM_RECORDS_SQL}) where model = 1),
f as (select structure_id, arg_min(case when record = 'MASTER' then {_i(51, 55)} end, case when record = 'MASTER' then line_no end) as declared_atoms,
             bool_or(record = 'END') as has_end from p group by structure_id),
c as (select structure_id, count(*) as counted_atoms,
             count(distinct case when res_name = 'HOH' then (chain, res_seq) end) as waters,
             count(distinct case when record = 'ATOM' then (chain, res_seq) end) as observed_residues from r group by structure_id),
s as (select structure_id, sum(n_res) as seqres_residues from (
        select structure_id, {_f(12, 12)} as chain, arg_min({_i(14, 17)}, line_no) as n_res from p where record = 'SEQRES' group by all)
      group by structure_id)
select f.structure_id, f.declared_atoms::int as declared_atoms, coalesce(c.counted_atoms, 0) as counted_atoms,
  coalesce(c.waters, 0) as waters, coalesce(s.seqres_residues, 0)::bigint as seqres_residues,
  coalesce(c.observed_residues, 0) as observed_residues, f.has_end,
  coalesce(f.declared_atoms = coalesce(c.counted_atoms, 0), false) as matches
from f left join c using (structure_id) left join s using (structure_id)
"""


def secondary_structure_content(spark: SparkSession, base: str) -> DataFrame:
    """Helix, sheet and coil shares per structure with declared and found disulfide counts."""
    lines = _lines(spark, base)
    atoms, ann = S.pdb_atoms(lines)[0], S.pdb_annotations(lines)
    res = Mol.annotate_residues(atoms, ann)
    shares = res.groupBy("structure_id").agg(
        F.count(F.lit(1)).alias("n_residues"),
        F.avg(F.when(F.col("ss") == "helix", 1.0).otherwise(0.0)).alias("helix"),
        F.avg(F.when(F.col("ss") == "sheet", 1.0).otherwise(0.0)).alias("sheet"),
        F.avg(F.when(F.col("ss") == "coil", 1.0).otherwise(0.0)).alias("coil"),
    )
    declared = ann.where(F.col("kind") == "ssbond").groupBy("structure_id").agg(F.count(F.lit(1)).alias("declared_ss"))
    found = Mol.disulfide_pairs(atoms).groupBy("structure_id").agg(F.count(F.lit(1)).alias("found_ss"))
    out = shares.join(declared, "structure_id", "left").join(found, "structure_id", "left")
    return out.select("structure_id", "n_residues", "helix", "sheet", "coil",
                      F.coalesce("declared_ss", F.lit(0)).alias("declared_ss"), F.coalesce("found_ss", F.lit(0)).alias("found_ss"))


SECONDARY_STRUCTURE_CONTENT_SQL = f"""
with r as ({RESIDUES_SQL}), an as ({ANNOTATIONS_SQL}), d as ({DISULFIDE_BONDS_SQL})
select structure_id, count(*) as n_residues, avg(case when ss = 'helix' then 1.0 else 0.0 end) as helix,
  avg(case when ss = 'sheet' then 1.0 else 0.0 end) as sheet, avg(case when ss = 'coil' then 1.0 else 0.0 end) as coil,
  (select count(*) from an where an.structure_id = r.structure_id and kind = 'ssbond') as declared_ss,
  (select count(*) from d where d.structure_id = r.structure_id) as found_ss
from r group by structure_id
"""


def residue_graphs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Residue contact graphs: graphs (classification label), residue nodes and CA contact edges."""
    lines = _lines(spark, base)
    atoms, ann = S.pdb_atoms(lines)[0], S.pdb_annotations(lines)
    # few of the atoms, which residues and their positions are both made from
    ca = atoms.where((F.col("record") == "ATOM") & (F.col("name") == "CA") & (F.col("model") == 1)).persist()
    pos = Mol.residue_positions(ca, Mol.annotate_residues(ca, ann)).persist()
    edges = Mol.residue_contacts(pos)
    graphs = S.pdb_headers(lines).select("structure_id", F.col("classification").alias("label"))
    return {"graphs": graphs, "nodes": pos.select("structure_id", "node", "chain", "res_seq", "res_name", "ss"), "edges": edges}


RESIDUE_NAMES = (
    "ALA", "ARG", "ASN", "ASP", "CYS", "GLN", "GLU", "GLY", "HIS", "ILE",
    "LEU", "LYS", "MET", "PHE", "PRO", "SER", "THR", "TRP", "TYR", "VAL",
)


def residue_one_hot(name: Column) -> Column:
    """One 1.0 at the amino acid's place among ``RESIDUE_NAMES``; the last place is for all other names."""
    known = [F.when(name == r, 1.0).otherwise(0.0) for r in RESIDUE_NAMES]
    return F.array(*known, F.when(name.isin(*RESIDUE_NAMES), 0.0).otherwise(1.0))


def residue_contact_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Directed CA contact edges (< 8 angstrom) between residues of every raw structure."""
    return residue_graphs(spark, base)["edges"]


RESIDUE_CONTACT_GRAPHS_SQL = f"""
with r as ({RESIDUES_SQL}),
n as (select *, (row_number() over (partition by structure_id order by chain nulls first, res_seq) - 1)::int as node from r),
ca as (select structure_id, chain, res_seq, arg_min(x, line_no) as x, arg_min(y, line_no) as y, arg_min(z, line_no) as z
       from ({ATOMS_SQL}) where record = 'ATOM' and name = 'CA' and model = 1 and (alt_loc is null or alt_loc = 'A') group by all),
p as (select n.structure_id, n.node, ca.x, ca.y, ca.z from n join ca using (structure_id, chain, res_seq))
select a.structure_id, a.node as src, b.node as dst, sqrt((a.x - b.x)^2 + (a.y - b.y)^2 + (a.z - b.z)^2) as distance
from p a join p b on a.structure_id = b.structure_id and a.node <> b.node
where sqrt((a.x - b.x)^2 + (a.y - b.y)^2 + (a.z - b.z)^2) < 8.0
"""


# ---------------------------------------------------------------- export and preparation


def gro_text(atoms: DataFrame) -> DataFrame:
    """Structure text lines ``(structure_id, line_no, line)`` from centred atoms with names and box side."""
    def dec3(c):
        return F.round(F.col(c).cast("decimal(20,10)"), 3).cast("double")

    atom_line = F.format_string(
        "%5d%-5s%5s%5d%8.3f%8.3f%8.3f", "res_seq", "res_name", "name", F.pmod(F.col("atom_index"), F.lit(100000)),
        dec3("x"), dec3("y"), dec3("z"),
    )
    body = atoms.select("structure_id", (F.col("atom_index") + 2).cast("int").alias("line_no"), atom_line.alias("line"))
    per = atoms.groupBy("structure_id").agg(F.count(F.lit(1)).alias("n"), F.first("side").alias("side"))
    side = F.round(F.col("side").cast("decimal(20,10)"), 5).cast("double")
    head = per.select("structure_id", F.lit(1).alias("line_no"), F.col("structure_id").alias("line")).unionByName(
        per.select("structure_id", F.lit(2).alias("line_no"), F.format_string("%5d", "n").alias("line"))).unionByName(
        per.select("structure_id", (F.col("n") + 3).cast("int").alias("line_no"), F.format_string("%10.5f%10.5f%10.5f", side, side, side).alias("line")))
    return head.unionByName(body)


def export_structures_gro(spark: SparkSession, base: str) -> DataFrame:
    """Centred prepared structures written back as structure text, one line per row."""
    return gro_text(centred_gro(spark, base))


def write_text_documents(lines: DataFrame, out: str, key: str = "structure_id", order: str = "line_no") -> None:
    """Write one text document per structure (``out/structure_id=<id>/part-*``) in line order."""
    lines.repartition(key).sortWithinPartitions(key, order).select(key, "line").write.mode("overwrite").partitionBy(key).text(out)


def _fmt3(c):
    return f"round({c}::decimal(20,10), 3)::double"


EXPORT_STRUCTURES_GRO_SQL = f"""
with c as ({CENTER_IN_BOX_SQL}), g as ({GRO_SQL}),
a as (select c.structure_id, c.atom_index, g.res_seq, g.res_name, g.name, c.x, c.y, c.z, c.side from c join g using (structure_id, atom_index)),
per as (select structure_id, count(*) as n, any_value(side) as side from a group by structure_id)
select structure_id, 1 as line_no, structure_id as line from per
union all select structure_id, 2, printf('%5d', n) from per
union all select structure_id, (atom_index + 2)::int,
  printf('%5d%-5s%5s%5d%8.3f%8.3f%8.3f', res_seq, res_name, name, atom_index % 100000, {_fmt3('x')}, {_fmt3('y')}, {_fmt3('z')}) from a
union all select structure_id, (n + 3)::int, printf('%10.5f%10.5f%10.5f', round(side::decimal(20,10), 5)::double,
  round(side::decimal(20,10), 5)::double, round(side::decimal(20,10), 5)::double) from per
"""


def without_water(structure_lines: DataFrame) -> DataFrame:
    """The lines of raw structure files without water, as (path, out_no, line).

    Atoms, their displacements and chain ends of water go, and its formula.
    All other lines stay as they are, readable or not, in their order.
    """
    lines = S.file_lines(structure_lines, ".pdb")
    line = F.col("line")
    placed = F.trim(cols(line, 1, 6)).isin("ATOM", "HETATM", "ANISOU", "TER") & (cols(line, 18, 20) == Mol.WATER)
    formula = (F.trim(cols(line, 1, 6)) == "FORMUL") & (cols(line, 13, 15) == Mol.WATER)
    kept = lines.where(~F.coalesce(placed | formula, F.lit(False)))
    return rank_within(kept, ["path"], "line_no", "out_no").select("path", "out_no", "line")


def export_clean_structures(spark: SparkSession, base: str) -> DataFrame:
    """Raw structure files in their own format without crystal water, one line per row."""
    return without_water(_lines(spark, base))


EXPORT_CLEAN_STRUCTURES_SQL = """
with l as (select path, line_no, regexp_replace(line, '\\r$', '') as line, trim(substr(line, 1, 6)) as record
           from (select distinct path, line_no, line from structure_lines where path like '%.pdb'))
select path, (row_number() over (partition by path order by line_no))::int as out_no, line from l
where not coalesce((record in ('ATOM', 'HETATM', 'ANISOU', 'TER') and substr(line, 18, 3) = 'HOH')
                   or (record = 'FORMUL' and substr(line, 13, 3) = 'HOH'), false)
"""


def prepared_structures(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Clean (model 1, alt A, no water), convert to nm, centre in a box; with restraints and quarantine."""
    lines = _lines(spark, base)
    atoms = S.pdb_atoms(lines, keep_text=True)[0]
    sel = atoms.where((F.col("model") == 1) & (F.col("alt_loc").isNull() | (F.col("alt_loc") == "A")))
    conv = converted_atoms(sel)
    is_water = F.coalesce(F.col("res_name") == "HOH", F.lit(False))
    waters = conv.where(is_water).groupBy("structure_id").agg(F.count(F.lit(1)).alias("n_waters_removed"))
    clean = conv.where(~is_water).select(
        "structure_id", "line_no", "name", "res_name", "res_seq",
        F.col("x_nm").cast("double").alias("x"), F.col("y_nm").cast("double").alias("y"), F.col("z_nm").cast("double").alias("z"),
    )
    centred = Mol.center_in_box(clean)
    ids = atoms.select("structure_id").distinct()
    empty = ids.join(clean.select("structure_id").distinct(), "structure_id", "left_anti").withColumn("reason", F.lit("no atoms left"))
    return {"atoms": centred, "waters": waters, "quarantine": empty}


def prepare_structures_for_simulation(spark: SparkSession, base: str) -> DataFrame:
    """Whole preparation per raw structure: atoms kept, waters removed, box side and restraint count."""
    parts = prepared_structures(spark, base)
    return preparation_summary(parts["atoms"], parts["waters"])


def preparation_summary(atoms: DataFrame, waters: DataFrame) -> DataFrame:
    """Per structure: atoms kept, waters removed, box side and restraint count."""
    per = atoms.groupBy("structure_id").agg(
        F.count(F.lit(1)).alias("n_atoms"), F.first("side").alias("side"),
        F.count_if(~Mol.is_hydrogen(F.col("name"))).alias("n_restraints"),
    )
    out = per.join(waters, "structure_id", "left")
    return out.select("structure_id", "n_atoms", F.coalesce("n_waters_removed", F.lit(0)).alias("n_waters_removed"), "side", "n_restraints")


def write_prepared_structures(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write prepared structure text, restraint files and the quarantine; reruns overwrite.  Returns the summary."""
    parts = prepared_structures(spark, base)
    a = rewritten(parts["atoms"], f"{out}/atoms")
    numbered = a.withColumn("atom_index", F.row_number().over(Window.partitionBy("structure_id").orderBy("line_no")))
    write_text_documents(gro_text(numbered), f"{out}/gro")
    restr = numbered.where(~Mol.is_hydrogen(F.col("name"))).select(
        "structure_id", F.col("atom_index").alias("serial"), F.lit(1).alias("funct"),
        F.lit(1000.0).alias("fx"), F.lit(1000.0).alias("fy"), F.lit(1000.0).alias("fz"))
    write_restraints(restr, f"{out}/posre")
    parts["quarantine"].write.mode("overwrite").parquet(f"{out}/quarantine")
    return rewritten(preparation_summary(a, parts["waters"]), f"{out}/summary")


PREPARE_STRUCTURES_FOR_SIMULATION_SQL = f"""
with a as (select * from ({ATOM_RECORDS_SQL})
           where serial is not null and res_seq is not null and x is not null and y is not null and z is not null
             and model = 1 and (alt_loc is null or alt_loc = 'A')),
conv as (select structure_id, line_no, res_name, case when res_name = 'ILE' and name = 'CD1' then 'CD' else name end as name,
                {_NM.format(c='x_text')}::double as x, {_NM.format(c='y_text')}::double as y, {_NM.format(c='z_text')}::double as z from a),
w as (select structure_id, count(*) as n_w from conv where res_name = 'HOH' group by structure_id),
c as (select * from conv where res_name is distinct from 'HOH'),
d as (select p.structure_id, max(sqrt((p.x - q.x)^2 + (p.y - q.y)^2 + (p.z - q.z)^2)) as diameter
      from c p join c q on p.structure_id = q.structure_id and p.line_no <= q.line_no group by p.structure_id)
select c.structure_id, count(*) as n_atoms, coalesce(any_value(w.n_w), 0) as n_waters_removed, any_value(d.diameter) + 2.4 as side,
  count(*) filter (where not coalesce(starts_with(c.name, 'H'), false)) as n_restraints
from c join d using (structure_id) left join w using (structure_id) group by c.structure_id
"""
