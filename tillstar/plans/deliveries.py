"""Merging deliveries of order rows into the fact table, one row for each order line.

The fact is stored in slices of consecutive line numbers (``level_0``). A delivery
only rewrites the slices that it has lines in, so its cost follows its own
size and not that of the fact. Merging a delivery again, or after a stop part-way,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.contracts import ORDER_LINES
from tillstar.plans.changes import Change, read_if_any
from tillstar.plans.jobs import DatasetCounts, Warehouse, process_dataset
from tillstar.sources import sinks

#: Line numbers in one slice of the fact.
SLICE = 10_000_000
TABLE = "orders_table"


def _slice() -> Column:
    return F.floor(F.col("level_0") / SLICE).cast("long").alias("slice")


def one_row_for_each_line(orders: DataFrame) -> DataFrame:
    """Clean order rows with copies of a line (same ``level_0``) left out."""
    others = [c for c in orders.columns if c != "level_0"]
    return orders.groupBy("level_0").agg(F.max(F.struct(*others)).alias("line")).select("level_0", "line.*")


def read_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The fact after all deliveries so far."""
    return _sliced(spark, warehouse.table(TABLE)).drop("slice")


def _sliced(spark: SparkSession, path: str) -> DataFrame:
    return read_if_any(spark, path, ORDER_LINES.schema.add("slice", "long"))


def merge_delivery(spark: SparkSession, raw: DataFrame, warehouse: Warehouse, delivery: str) -> DatasetCounts:
    """Validate one delivery and merge its valid rows into the fact.

    An unknown line is added, a known one is replaced, and lines that the delivery
    lacks stay. Raw rejects and error records lie under ``deliveries/<delivery>``.
    """
    fact, own = warehouse.table(TABLE), Warehouse(f"{warehouse.root}/deliveries/{delivery}")
    counts = process_dataset(spark, ORDER_LINES, raw, own, TABLE)
    clean = spark.read.schema(ORDER_LINES.schema).parquet(own.table(TABLE))
    # Dealt by ranges of line numbers, one shuffle both brings copies together and keeps each slice in few tasks.
    lines = one_row_for_each_line(clean.repartitionByRange("level_0"))

    def put_in_place(staged: str) -> None:
        changed = _sliced(spark, staged).write.mode("overwrite").options(**sinks.COMPACT, partitionOverwriteMode="dynamic")
        changed.partitionBy("slice").parquet(fact)

    def stage(staged: str) -> None:
        # At most one number for each ten million lines.
        slices = [row[0] for row in clean.select(_slice()).distinct().collect()]
        held = _sliced(spark, fact).where(F.col("slice").isin(slices)).drop("slice")
        unchanged = held.join(clean.select("level_0"), "level_0", "left_anti").select("*", _slice()).hint("rebalance", "slice")
        merged = unchanged.unionByName(lines.select("*", _slice()))
        merged.write.mode("overwrite").options(**sinks.COMPACT).partitionBy("slice").parquet(staged)

    Change(spark, f"{warehouse.root}/merge", put_in_place).make(stage)
    return counts
