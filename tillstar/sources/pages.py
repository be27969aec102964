"""Tables extracted from the pages of documents, gathered into one table.

:func:`decode_documents` reads documents as binary files and runs a
caller-supplied decoder per document inside ``mapInPandas`` (one document
per task at most, many documents in parallel); the decoder yields the
header and rows of each table on each page. :func:`align_pages` puts every
cell under the header name it belongs to, so tables whose columns come in
a different order or with missing columns still union by name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decoder takes a document's bytes and yields (page, header, rows) per table.
Decoder = Callable[[bytes], Iterable[tuple[int, list[str], list[list[str | None]]]]]

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("page", T.LongType(), False),
        T.StructField("table_no", T.IntegerType(), False),
        T.StructField("row_no", T.IntegerType(), False),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


def decode_documents(spark: SparkSession, path: str, decoder: Decoder) -> DataFrame:
    """Every row of every table of every document under ``path``, as a cell map."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_path, content in zip(batch["path"], batch["content"]):
                out = []
                for table_no, (page, header, rows) in enumerate(decoder(bytes(content))):
                    for row_no, row in enumerate(rows):
                        out.append((doc_path, int(page), table_no, row_no, dict(zip(header, row))))
                yield pd.DataFrame(out, columns=[f.name for f in CELLS_SCHEMA.fields])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(run, CELLS_SCHEMA)


def align_pages(cells: DataFrame, header: list[str]) -> DataFrame:
    """One row per extracted row: ``page`` and each header column as text."""
    return cells.select(
        F.col("page"), *[F.col("cells").getItem(h).alias(h) for h in header]
    )


def union_page_tables(page_rows: DataFrame, header: list[str], page: str = "page") -> DataFrame:
    """Rows already split per page, aligned to ``header`` by column name.

    A header column that the input lacks comes back as nulls; a page that
    appears twice contributes its rows twice. Values are untouched.
    """
    present = set(page_rows.columns)
    cols = [
        (F.col(f"`{h}`").cast("string") if h in present else F.lit(None).cast("string")).alias(h)
        for h in header
    ]
    return page_rows.select(F.col(page).cast("long").alias("page"), *cols)
