"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoints of iterative jobs are removed once no plan refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("nodeforge")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", memory)
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    On a cluster ``spark.checkpoint.dir`` points at shared storage and is used
    as is.  Only when nothing is configured in a local session a fresh folder
    is created and registered; a cluster can't share one, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="nodeforge-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for written tables.

    The folder sits under the configured ``spark.checkpoint.dir`` itself (not
    under the per-application subfolder Spark makes for RDD checkpoints), so
    a job restarted in a new application finds what the stopped one wrote.
    """
    current = ensure_checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or current
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "nodeforge", *parts)


def output_dir(spark: SparkSession, job: str, base: str) -> str:
    """The folder of a job's tables or stream state for the input folder ``base``, the same in every session."""
    return work_dir(spark, job, hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16])


def content_mark(table: DataFrame) -> str:
    """Schema, row count and sum of row hashes: equal for the same rows in any order, different once a row changes."""
    row = table.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)")).alias("s")).first()
    return f"{table.schema.simpleString()}:{row['n']}:{row['s']}"


def content_dir(spark: SparkSession, job: str, tables: list[DataFrame], **settings) -> str:
    """Folder of one job over the content of its tables, with its settings.

    The same job over the same rows finds its earlier checkpoints here and
    resumes from the last saved step instead of starting again; once a row or a
    setting changes, it starts anew.
    """
    marks = [*map(content_mark, tables), *(f"{k}={v}" for k, v in sorted(settings.items()))]
    return work_dir(spark, job, hashlib.sha1("\n".join(marks).encode()).hexdigest()[:16])
