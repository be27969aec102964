"""Session helpers: the shared folder and a default local session."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.tillstar.warehouse"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def warehouse_root(spark: SparkSession, source: str, job: str) -> str:
    """Output folder of ``job`` run on the extracts in ``source``.

    ``spark.tillstar.warehouse`` sets the root; otherwise it lies in the
    shared folder. Each job and source gets its own subfolder, so runs on
    different sources never overwrite each other.
    """
    root = spark.conf.get(WAREHOUSE_KEY, None) or f"{shared_dir(spark)}/tillstar"
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(full.encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{tag}/{job}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillstar")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not (spark.conf.get(CHECKPOINT_KEY, None)):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
