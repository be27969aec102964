"""Whole-table reads from a source database, or from a stored table copy.

A JDBC read is split into ``num_partitions`` range queries on a numeric
column, so a large table is read by many tasks in parallel instead of one
connection. A failed read fails the job: Spark never returns part of a
table from a failed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(
    spark: SparkSession,
    table: str,
    *,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read ``table`` whole, every column as stored.

    With ``url`` the table is read over JDBC: the bounds of ``partition_column``
    are taken from the table itself and the read is split into
    ``num_partitions`` ranges. ``num_partitions=1`` reads over one connection. Without ``url``, ``table`` is the path of
    a stored copy in ``fmt`` (Parquet by default), read with ``schema`` when
    one is declared.
    """
    if url is None:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(table)
    props = dict(properties or {})
    if num_partitions == 1:
        return spark.read.jdbc(url, table, properties=props)
    if partition_column is None:
        raise ValueError("name a numeric partition_column, or ask for one connection with num_partitions=1")
    bounds = (
        spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        )
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props,
    )
