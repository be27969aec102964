"""A repaired copy of the star, whose primary and foreign keys can all be set.

The loaded star stays as it is, for the reports that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.integrity import add_missing_keys, add_unknown_members, orphan_cards
from tillstar.plans.jobs import STAR_KEYS, Warehouse
from tillstar.plans.mart import agreed
from tillstar.sources import sinks

REPAIR_SCHEMA = (
    "table_name string, key_column string, loaded_rows long, merged_rows long, added_rows long, relinked_rows long"
)


def _replace(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    sinks.overwrite_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def merge_repeated(spark: SparkSession, loaded: DataFrame, key: str, path: str) -> tuple[DataFrame, int, int]:
    """One row for each ``key``, as :func:`agreed` makes it, with the number of rows and of keys before.

    Keys alone are counted first. The few that repeat are written to ``path``, and only their rows are
    grouped; all others stay as they are.
    """
    seen = Observation()
    counted = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).observe(
        seen, F.sum("rows").alias("rows"), F.count(key).alias("keys"))
    repeated = _replace(spark, counted.where((F.col("rows") > 1) & F.col(key).isNotNull()).select(key), path)
    single = loaded.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(loaded.columns)
    merged = agreed(loaded.join(repeated, key, "left_semi"), key).select(loaded.columns)
    return single.unionByName(merged), seen.get["rows"] or 0, seen.get["keys"] or 0


def repair_star(spark: SparkSession, star: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write repaired copies of the six tables in ``star``; one row for each dimension with what changed.

    Fact rows all stay. A card number that no card has, but whose digits are one,
    is replaced by them (``relinked_rows``). Dimension rows that share a key become one,
    with the values on which all of them agree (``merged_rows`` fewer). Fact keys that
    a dimension still lacks get a placeholder row each (``added_rows``).
    Repairing a repaired star changes nothing.
    """
    fact = star["orders_table"]
    found = orphan_cards(fact, star["dim_card_details"]).where("repairable").select("card_number", "rows", "key")
    # Stored, so that the join below can be split where very many lines hold one card number.
    digits = _replace(spark, found, warehouse.repaired("relinked_cards"))
    relinked = digits.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    linked = fact.join(digits.drop("rows"), "card_number", "left").withColumn("card_number", F.coalesce("key", "card_number"))
    fact = _replace(spark, linked.select(fact.columns), warehouse.repaired("orders_table"))

    changes = []
    for name, key in STAR_KEYS.items():
        merged, before, keys = merge_repeated(spark, star[name], key, warehouse.repaired(f"repeated_{key}"))
        complete = add_unknown_members(merged, fact) if name == "dim_store_details" else add_missing_keys(merged, key, fact)
        rows = _replace(spark, complete, warehouse.repaired(name)).count()
        changes.append((name, key, before, before - keys, rows - keys, relinked if key == "card_number" else 0))
    return spark.createDataFrame(changes, REPAIR_SCHEMA)
