"""Jobs that write all their tables and return the main one.

A job has one folder below the shared checkpoint folder for each input folder.
Its tables are overwritten, so a job that runs twice, or again after a stop,
leaves every row once.  Rows set aside, counts and shortfalls are tables of the
same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeforge.plans import citations, collection, ratings, runs, specimens, structures
from nodeforge.session import output_dir
from nodeforge.sources.tables import Tables, rewritten

#: Atoms whose pairs share a file, so that one huge structure is spread over several.
ATOMS_PER_FILE = 50_000


# ---------------------------------------------------------------- films and ratings


def ingest_films(spark: SparkSession, base: str) -> DataFrame:
    """Write the film catalogue with its tag lists."""
    return rewritten(ratings.ingest_films(spark, base), f"{output_dir(spark, 'ingest_films', base)}/films")


def ingest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean ratings, and the others with the reason against them."""
    out = output_dir(spark, "ingest_ratings", base)
    ratings.write_ingested_ratings(spark, base, out)
    return spark.read.parquet(f"{out}/ratings_clean")


def upsert_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write the current rating of each user for each film."""
    return rewritten(ratings.upsert_ratings(spark, base), f"{output_dir(spark, 'upsert_ratings', base)}/current")


def build_rating_graph(spark: SparkSession, base: str) -> DataFrame:
    """Write the nodes of each type, film features, edges of each relation and the count of dropped ratings."""
    out = output_dir(spark, "build_rating_graph", base)
    ratings.write_rating_graph(spark, base, out)
    return spark.read.parquet(f"{out}/edges").select("src_type", "rel", "dst_type", "src", "dst")


def split_rating_links(spark: SparkSession, base: str) -> DataFrame:
    """Write the supervision pairs, the message edges of each split and the non-links that each split lacks."""
    out = output_dir(spark, "split_rating_links", base)
    t = Tables(spark, base)
    parts = ratings.link_split(ratings.known_pairs(t.ratings, t.films), t.films)
    parts["messages"].write.mode("overwrite").partitionBy("split").parquet(f"{out}/messages")
    lacking = spark.createDataFrame(sorted(parts["shortfall"].items()), "split string, missing long")
    lacking.write.mode("overwrite").parquet(f"{out}/shortfall")
    return rewritten(parts["pairs"].select("split", "user_id", "film_id", F.col("label").cast("int")), f"{out}/pairs")


def build_film_triples(spark: SparkSession, base: str) -> DataFrame:
    """Write the dictionary of entities and the triples of film facts."""
    out = output_dir(spark, "build_film_triples", base)
    parts = ratings.film_triples(Tables(spark, base).films)
    parts["entities"].write.mode("overwrite").parquet(f"{out}/entities")
    return rewritten(parts["triples"], f"{out}/triples")


# ---------------------------------------------------------------- graphs


def build_citation_graph(spark: SparkSession, base: str) -> DataFrame:
    """Write papers with their word vectors, edges, and citations with an unknown end."""
    out = output_dir(spark, "build_citation_graph", base)
    citations.write_citation_graph(spark, base, out)
    return spark.read.parquet(f"{out}/nodes").drop("x")


def build_citation_link_graph(spark: SparkSession, base: str) -> DataFrame:
    """Write the undirected links between papers and the papers that have any."""
    out = output_dir(spark, "build_citation_link_graph", base)
    citations.write_citation_link_graph(spark, base, out)
    return spark.read.parquet(f"{out}/links")


def build_graph_collection(spark: SparkSession, base: str) -> DataFrame:
    """Write graphs, nodes and edges in order of the graphs, and edges that leave their graph."""
    out = output_dir(spark, "build_graph_collection", base)
    collection.write_graph_collection(spark, base, out)
    return spark.read.parquet(f"{out}/nodes")


def filter_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Write nodes, edges and labels of the graphs that are large enough and closed."""
    out = output_dir(spark, "filter_graphs", base)
    collection.write_filtered_graphs(spark, base, out)
    return spark.read.parquet(f"{out}/nodes").select("node_id", "graph_id", "node_label")


def build_specimen_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Write specimen graphs, their nodes and shared edges, and the specimens rejected."""
    out = output_dir(spark, "build_specimen_graphs", base)
    specimens.write_specimen_graphs(spark, base, out)
    return spark.read.parquet(f"{out}/nodes")


# ---------------------------------------------------------------- structures


def ingest_pdb_atoms(spark: SparkSession, base: str) -> DataFrame:
    """Write the atoms of raw structures, and records that can't be read."""
    out = output_dir(spark, "ingest_pdb_atoms", base)
    structures.write_pdb_atoms(spark, base, out)
    return spark.read.parquet(f"{out}/atoms")


def ingest_gro_structures(spark: SparkSession, base: str) -> DataFrame:
    """Write atoms and boxes of prepared structures, and files that declare another number of atoms."""
    out = output_dir(spark, "ingest_gro_structures", base)
    structures.write_gro_structures(spark, base, out)
    return spark.read.parquet(f"{out}/gro_atoms")


def heavy_atom_restraints(spark: SparkSession, base: str) -> DataFrame:
    """Write the restraints of heavy atoms as a table and as one file for each structure."""
    out = output_dir(spark, "heavy_atom_restraints", base)
    restraints = rewritten(structures.heavy_atom_restraints(spark, base), f"{out}/restraints")
    structures.write_restraints(restraints, f"{out}/files")
    return restraints


def neighbor_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Write close atom pairs, a folder for each structure."""
    pairs = structures.neighbor_pairs(spark, base)
    part = F.floor(F.col("atom_i") / ATOMS_PER_FILE)
    return rewritten(pairs.repartition("structure_id", part), f"{output_dir(spark, 'neighbor_pairs', base)}/pairs", "structure_id")


def disulfide_bonds(spark: SparkSession, base: str) -> DataFrame:
    """Write close sulphur pairs, and declared bonds whose atoms aren't close."""
    out = output_dir(spark, "disulfide_bonds", base)
    found, missing = structures.disulfide_report(spark, base)
    missing.write.mode("overwrite").parquet(f"{out}/declared_only")
    return rewritten(found, f"{out}/bonds")


def residue_contact_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Write graphs with their classification, residues with name and secondary structure, and contacts."""
    out = output_dir(spark, "residue_contact_graphs", base)
    parts = structures.residue_graphs(spark, base)
    parts["graphs"].write.mode("overwrite").parquet(f"{out}/graphs")
    nodes = parts["nodes"].withColumn("x", structures.residue_one_hot(F.col("res_name")))
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    return rewritten(parts["edges"], f"{out}/edges")


def export_structures_gro(spark: SparkSession, base: str) -> DataFrame:
    """Write every centred structure as a text document."""
    out = output_dir(spark, "export_structures_gro", base)
    atoms = rewritten(structures.centred_gro(spark, base), f"{out}/atoms")
    lines = rewritten(structures.gro_text(atoms), f"{out}/lines")
    structures.write_text_documents(lines, f"{out}/documents")
    return lines


def export_clean_structures(spark: SparkSession, base: str) -> DataFrame:
    """Write every raw structure file without its water, as a text document in its own format."""
    out = output_dir(spark, "export_clean_structures", base)
    lines = rewritten(structures.export_clean_structures(spark, base), f"{out}/lines")
    structures.write_text_documents(lines, f"{out}/documents", "path", "out_no")
    return lines


def prepare_structures_for_simulation(spark: SparkSession, base: str) -> DataFrame:
    """Write a text document and a restraint file for each prepared structure, and structures left without atoms."""
    return structures.write_prepared_structures(spark, base, output_dir(spark, "prepare_structures_for_simulation", base))


# ---------------------------------------------------------------- runs


def ingest_run_params(spark: SparkSession, base: str) -> DataFrame:
    """Write run parameters, and lines that hold none."""
    out = output_dir(spark, "ingest_run_params", base)
    runs.write_run_params(spark, base, out)
    return spark.read.parquet(f"{out}/params")


def ingest_energy_series(spark: SparkSession, base: str) -> DataFrame:
    """Write energy series, and lines that are cut off or malformed."""
    out = output_dir(spark, "ingest_energy_series", base)
    runs.write_energy_series(spark, base, out)
    return spark.read.parquet(f"{out}/series")
