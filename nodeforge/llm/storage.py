"""Tables that an operator writes between its steps, in the shared folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nodeforge.session import ensure_checkpoint_dir


#: Rows that Spark hands to Python at once; texts may be long, so far fewer than its default.
BATCH_ROWS = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to BATCH_ROWS rows, which bounds the memory of Python workers."""
    if not 0 < int(spark.conf.get(_BATCH)) <= BATCH_ROWS:
        spark.conf.set(_BATCH, BATCH_ROWS)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base``."""
    bound_batches(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps start from the written rows, so a lost executor costs no more
    than its own tasks, and nothing before this step runs twice.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
