"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, for every node in ``edges(a, b)``.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them. That shrinks stars and chains alike, in a number of
    rounds that grows with the logarithm of the graph. No round gathers a
    node's neighbours in one place.
    """
    found = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        found = stored(larger.distinct(), "edges")
        least = found.groupBy("a").agg(F.min("b").alias("least"))
        smaller = found.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        found = stored(smaller.filter("a <> b").distinct(), "edges")
        # Each round sums up to less, until only edges from a node to its component's smallest are left.
        now = found.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if now == before:
            break
        before = now
    roots = found.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return found.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
