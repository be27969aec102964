"""Apply a column rule to a list of values."""

from __future__ import annotations

from pyspark.sql import functions as F


def one_column(spark, values, dtype="string"):
    """A one-column frame ``v`` with the given values (None for null)."""
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    """``fn`` applied to each value, in input order."""
    df = one_column(spark, values, dtype)
    rows = df.select(fn(F.col("v")).alias("r")).collect()
    return [r["r"] for r in rows]
