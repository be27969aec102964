"""Writers for warehouse tables, quarantined rows and error records.

Every writer replaces its target whole (``overwrite``), so rerunning a
job after a failure part-way leaves the same tables as a clean run.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: For Parquet. Keys are mostly UUIDs in hexadecimal, which other codecs hardly shrink.
COMPACT = {"compression": "zstd"}


def overwrite_table(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    retries: int = 3,
    delay: float = 5.0,
    options: dict[str, str] | None = None,
) -> None:
    """Replace the table at ``path`` with the rows of ``df``, never appending.

    The whole overwrite is retried up to ``retries`` attempts, ``delay``
    seconds apart; the last failure is raised.
    """
    options = (COMPACT if fmt == "parquet" else {}) | (options or {})
    for attempt in range(1, retries + 1):
        try:
            df.write.mode("overwrite").format(fmt).options(**options).save(path)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay)


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], retries: int = 3, delay: float = 5.0) -> None:
    """Replace a database table with the rows of ``df`` (no row label column)."""
    for attempt in range(1, retries + 1):
        try:
            df.write.jdbc(url, table, mode="overwrite", properties=properties)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write raw rejected rows as CSV with a header, replacing earlier rejects.

    The folder is replaced even when there are no rejects now, so stale
    rejects of an earlier run never survive. Nested values (CSV has no
    type for them) are written as JSON text.
    """
    nested = (T.ArrayType, T.MapType, T.StructType)
    flat = rejected.select(
        [
            (F.to_json(F.col(f"`{f.name}`")) if isinstance(f.dataType, nested) else F.col(f"`{f.name}`")).alias(f.name)
            for f in rejected.schema.fields
        ]
    )
    (
        flat.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_records(df: DataFrame, path: str) -> None:
    """Write a report or error table as Parquet, replacing it."""
    df.write.mode("overwrite").parquet(path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
