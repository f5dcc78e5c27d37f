"""Declared schemas of the input tables and a reader that enforces them.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reading with a
declared schema keeps column types stable across files and prunes columns at
the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ratings": _schema(("user_id", L), ("film_id", L), ("rating", D), ("rated_at", TS), ("received_at", TS)),
    "films": _schema(("film_id", L), ("title", S), ("genres", S)),
    "papers": _schema(("paper_id", L), ("words", T.ArrayType(I)), ("topic", S), ("split", S)),
    "cites": _schema(("citing", L), ("cited", L)),
    "graph_labels": _schema(("graph_id", L), ("label", I)),
    "graph_nodes": _schema(("node_id", L), ("graph_id", L), ("node_label", I), ("attrs", T.ArrayType(T.FloatType()))),
    "graph_edges": _schema(("src", L), ("dst", L)),
    "specimens": _schema(
        ("specimen_id", L), ("site", S), ("age", I), ("sex", S), ("diagnosis", S), ("expr", T.ArrayType(D))
    ),
    "gene_matrix": _schema(("gene", I), ("weights", T.ArrayType(D))),
    "structure_lines": _schema(("path", S), ("line_no", I), ("line", S)),
    "run_lines": _schema(("path", S), ("line_no", I), ("line", S)),
    "param_defaults": _schema(("param", S), ("default_value", S), ("kind", S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).ratings`` reads ``<base>/ratings.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def rewritten(df: DataFrame, path: str, *folders: str) -> DataFrame:
    """``df`` written to ``path``, in place of what an earlier run wrote there, and read back.

    ``folders`` names columns whose values have a folder each.
    """
    df.write.mode("overwrite").partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` in any file system; None if nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
