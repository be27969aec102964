"""Tables held in JSON: record files, or column documents keyed by row label.

* Records (JSON Lines, one object per line) split across tasks like any
  text file and are the layout to use at scale.
* A column document is one object ``{column: {label: value}}``, the layout a
  data-frame library writes by default. Each document is parsed in one
  task, then its cells are exploded and pivoted back into rows by label
  with a shuffle, so many documents still load in parallel.

:func:`fetch_document` downloads a document and raises on any failure, so a
failed download can never be mistaken for data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines records with a declared schema; values not in it are ignored."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_column_document(
    spark: SparkSession, path: str, columns: list[str], label: str = "label"
) -> DataFrame:
    """One row per row label of ``{column: {label: value}}`` documents.

    Values come back as text (numbers keep their JSON text); a value that a
    column lacks for a label is null. Only ``columns`` are kept, in order.
    Documents that use the same labels keep their own rows.
    """
    doc = spark.read.option("wholetext", True).text(path).select("value", F.col("_metadata.file_path").alias("document"))
    cells = doc.select(
        F.explode(F.from_json("value", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))).alias("column", "entries"),
        "document",
    ).select("document", "column", F.explode("entries").alias(label, "value"))
    rows = cells.where(F.col("column").isin(columns)).groupBy("document", label).agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns]
    )
    return rows.select(label, *columns)


class DownloadError(RuntimeError):
    """A document could not be downloaded."""


def fetch_document(url: str, transport: Callable[[str], tuple[int, bytes]]) -> bytes:
    """Body of ``url``; any status but 200 or a transport error raises."""
    try:
        status, body = transport(url)
    except Exception as exc:
        raise DownloadError(f"download of {url} failed: {exc!r}") from exc
    if status != 200:
        raise DownloadError(f"download of {url} returned status {status}")
    return body
