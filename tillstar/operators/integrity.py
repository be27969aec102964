"""Key audits of the star schema and the opt-in unknown-member repair.

Findings come back as DataFrames instead of failing a load: a key audit
is a grouped count (primary keys) or an anti-join (foreign keys). The fact
is reduced to one row per distinct key value with a map-side combine
before any join, so a hot key value never travels as many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import digits_only


def _anti(counted: DataFrame, keys: DataFrame, on: list[str], count: str) -> DataFrame:
    """Rows of an aggregated ``counted`` whose ``on`` values are not in ``keys``.

    The condition also reads the aggregated ``count`` column. A condition on
    grouping keys alone lets the optimizer move the anti-join below the
    aggregation, which would shuffle every fact row (a hot key included)
    instead of one combined row per distinct key.
    """
    cond = reduce(lambda a, b: a & b, [counted[c] == keys[c] for c in on]) & (counted[count] > 0)
    return counted.join(keys, cond, "left_anti")


def primary_key_audit(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Key values that are null or repeated, per (table name, key column, table).

    One row per offending value with the number of rows holding it; a null
    key is always reported, with ``key_value`` null.
    """
    parts = []
    for name, key, df in tables:
        counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(
            counts.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(fact: DataFrame, links: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Fact key values with no equal key in their dimension.

    ``links`` holds (fact column, dimension name, dimension, dimension key).
    The fact is scanned once: all its keys are exploded into (column,
    value) pairs and counted in one aggregation, then anti-joined with the
    distinct dimension keys. Null fact keys are not orphans; matching is
    exact and case-sensitive.
    """
    pairs = F.array(
        *[F.struct(F.lit(col).alias("fact_column"), F.col(col).cast("string").alias("key_value")) for col, _, _, _ in links]
    )
    counted = (
        fact.select(F.inline(pairs))
        .where(F.col("key_value").isNotNull())
        .groupBy("fact_column", "key_value")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    keys = reduce(
        DataFrame.unionByName,
        [
            dim.select(F.lit(col).alias("fact_column"), F.col(key).cast("string").alias("key_value"))
            for col, _, dim, key in links
        ],
    ).distinct()
    names = reduce(
        lambda acc, link: acc.when(F.col("fact_column") == link[0], F.lit(link[1])),
        links[1:],
        F.when(F.col("fact_column") == links[0][0], F.lit(links[0][1])),
    )
    return _anti(counted, keys, ["fact_column", "key_value"], "fact_rows").select(
        "fact_column", names.alias("dimension"), "key_value", "fact_rows"
    )


def orphan_cards(fact: DataFrame, cards: DataFrame) -> DataFrame:
    """Fact card numbers that match no card, with their fact ``rows``, their digits (``key``) and whether those match one."""
    card_keys = cards.select(F.col("card_number").alias("key")).distinct()
    counted = (
        fact.where(F.col("card_number").isNotNull())
        .groupBy("card_number")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    orphans = _anti(counted, card_keys.withColumnRenamed("key", "card_number"), ["card_number"], "rows")
    digits = orphans.withColumn("key", digits_only(F.col("card_number")))
    flagged = digits.join(card_keys.withColumn("hit", F.lit(True)), "key", "left")
    return flagged.select("card_number", "rows", "key", F.coalesce("hit", F.lit(False)).alias("repairable"))


def card_key_mismatch(fact: DataFrame, cards: DataFrame) -> DataFrame:
    """Fact card numbers that match no card, split by whether digits-only matching would.

    ``orphan_rows`` counts fact rows and ``orphan_values`` distinct card
    numbers, for each value of ``repairable`` that occurs.
    """
    return orphan_cards(fact, cards).groupBy("repairable").agg(
        F.sum("rows").cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_values"),
    )


def add_missing_keys(dimension: DataFrame, key: str, fact: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """``dimension`` plus one placeholder row for each distinct fact ``key`` that it lacks.

    A placeholder's other columns hold their value in ``defaults``, or null.
    """
    keys = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = _anti(keys, dimension.select(key), [key], "rows").select(key)
    values = {**(defaults or {}), key: F.col(key)}
    placeholders = missing.select([values.get(c, F.lit(None)).cast(t).alias(c) for c, t in dimension.dtypes])
    return dimension.unionByName(placeholders)


def add_unknown_members(stores: DataFrame, fact: DataFrame) -> DataFrame:
    """Stores plus one placeholder per distinct fact store code they lack.

    A placeholder has text fields ``Unknown``, numbers 0 and a null opening
    date and ``lat``, so inner joins of the fact keep its sales.
    """
    texts = ("address", "locality", "store_type", "country_code", "continent")
    numbers = ("index", "longitude", "staff_numbers", "latitude")
    defaults = {c: F.lit("Unknown") for c in texts} | {c: F.lit(0) for c in numbers}
    return add_missing_keys(stores, "store_code", fact, defaults)
