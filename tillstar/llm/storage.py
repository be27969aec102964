"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import CHECKPOINT_KEY, shared_dir


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a session without one (a local test) gets its own."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.conf.set(CHECKPOINT_KEY, tempfile.mkdtemp(prefix="tillstar-"))
        return shared_dir(spark)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    This cuts the lineage at files that survive a lost executor, and keeps
    later steps that read the frame more than once from computing it again.
    """
    path = f"{shared_root(df.sparkSession)}/tillstar-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
