"""One wide row for each order line, with what the dimensions say about it.

Dimension keys may repeat. A value is looked up only if all rows with that key
agree on it, so a join never repeats or drops a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import sale_time
from tillstar.operators.nearest import nearest_places
from tillstar.plans.reports import MONEY, SALES


def agreed(dimension: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``: each other column's value if all rows with that key have it, else null."""
    def value(c: str):
        same = (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
        return F.when(same, F.min(c)).alias(c)

    return dimension.where(F.col(key).isNotNull()).groupBy(key).agg(*[value(c) for c in dimension.columns if c != key])


def product_lookup(products: DataFrame) -> DataFrame:
    price = F.col("product_price").cast(MONEY).alias("price")
    return agreed(products.select("product_code", "category", price), "product_code")


def time_lookup(date_times: DataFrame) -> DataFrame:
    time = sale_time(F.col("year"), F.col("month"), F.col("day"), F.col("timestamp")).alias("sale_time")
    return agreed(date_times.select("date_uuid", time), "date_uuid")


def lookups(users: DataFrame, cards: DataFrame, stores: DataFrame, products: DataFrame, date_times: DataFrame) -> dict[str, DataFrame]:
    """What the mart takes from each dimension, by the key that leads there."""
    return {
        "date_uuid": time_lookup(date_times),
        "user_uuid": agreed(users.select("user_uuid", F.col("country_code").alias("customer_country_code")), "user_uuid"),
        "card_number": agreed(cards.select("card_number", "card_provider"), "card_number"),
        "store_code": agreed(stores.select("store_code", "store_type", F.col("country_code").alias("store_country_code")), "store_code"),
        "product_code": product_lookup(products),
    }


def _with_sales(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sales", (F.col("price") * F.col("product_quantity")).cast(SALES))


def sales_mart(lines: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
    """Every order line with its looked-up values; ``found`` is what :func:`lookups` returns, best stored."""
    for key, values in found.items():
        lines = lines.join(values, key, "left")
    return _with_sales(lines).select(
        "level_0", "sale_time", "user_uuid", "customer_country_code", "card_provider", "store_code", "store_type",
        "store_country_code", "product_code", "category", "product_quantity", "sales",
    )


def _totals(key: str, lines: DataFrame, products: DataFrame, date_times: DataFrame) -> DataFrame:
    """Sales for each ``key`` of the order lines; lines without a known price or time count as sales all the same."""
    sold = _with_sales(lines.join(product_lookup(products), "product_code", "left").join(time_lookup(date_times), "date_uuid", "left"))
    return sold.groupBy(key).agg(
        F.count(F.lit(1)).alias("numbers_of_sales"), F.sum("product_quantity").alias("units"), F.sum("sales").alias("total_sales"),
        F.min("sale_time").alias("first_sale"), F.max("sale_time").alias("last_sale"),
    )


AMOUNTS = {"numbers_of_sales": "long", "units": "decimal(38,2)", "total_sales": SALES}


def _or_zero(*names: str) -> list[Column]:
    return [F.coalesce(c, F.lit(0)).cast(AMOUNTS[c]).alias(c) for c in names]


def customer_sales(users: DataFrame, lines: DataFrame, products: DataFrame, date_times: DataFrame) -> DataFrame:
    """What each customer has bought and when; customers without sales are included."""
    totals = _totals("user_uuid", lines, products, date_times)
    return users.select("user_uuid").distinct().join(totals, "user_uuid", "left").select(
        "user_uuid", *_or_zero(*AMOUNTS), "first_sale", "last_sale"
    )


def store_review(stores: DataFrame, lines: DataFrame, products: DataFrame, date_times: DataFrame) -> DataFrame:
    """Each store's sales, staff and nearest other store; stores without sales are included.

    Stores that share a code each get all sales of that code.
    """
    totals = _totals("store_code", lines, products, date_times)
    nearest = nearest_places(stores, "index", "latitude", "longitude").select(
        "index", F.col("nearest").alias("nearest_index"), F.col("km").alias("nearest_km"))
    return stores.join(totals, "store_code", "left").join(nearest, "index", "left").select(
        "index", "store_code", "locality", "staff_numbers", *_or_zero("numbers_of_sales", "total_sales"), "last_sale",
        "nearest_index", "nearest_km",
    )
