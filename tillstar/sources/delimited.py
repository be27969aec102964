"""Delimited text files with a header, read as text columns.

Cells equal to a missing-value token become null; every other cell is kept
unchanged, padding included. Quoted cells may hold delimiters and line
breaks; the latter need ``multi_line=True``, with which Spark reads each file in
one task, so such an extract should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.text import MISSING_TOKENS, missing_to_null

# The reader's null marker: a character that never occurs in text cells, so
# only an empty unquoted cell reads as null and a quoted "" stays an empty
# string, as the writer wrote them.
NO_TOKEN = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    missing: tuple[str, ...] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row, applying ``schema`` by position.

    The header's names are ignored in favour of the declared ones, so an
    unnamed leading column (a saved row label) gets a usable name. Text
    columns map ``missing`` tokens to null.
    """
    raw_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    df = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NO_TOKEN)
        .schema(raw_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = missing_to_null(F.col(f"`{f.name}`"), missing)
        if not isinstance(f.dataType, T.StringType):
            from tillstar.functions.numbers import read_integer

            c = read_integer(c) if isinstance(f.dataType, T.IntegralType) else c.try_cast(f.dataType)
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None) -> None:
    """Write ``df`` as quoted CSV with a header, replacing ``path``.

    Cells with delimiters, quotes or line breaks are quoted and survive a
    round trip through :func:`read_csv`; white space is kept as is. A null
    is written as nothing and an empty string as ``""``, so the two stay apart.
    """
    out = df
    if header_names is not None:
        out = df.toDF(*header_names)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
