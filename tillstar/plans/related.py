"""Products that the same customers buy, to suggest them beside each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.plans.jobs import Warehouse
from tillstar.sources import sinks

#: Products of one customer that meet in one task with all others they bought.
PART = 1000


def on_sale(products: DataFrame) -> DataFrame:
    """Product codes of which no row says that the product was removed."""
    state = F.coalesce(F.col("removed") == "Still_avaliable", F.lit(False))
    return products.where("product_code is not null").groupBy("product_code").agg(F.min(state).alias("kept")).where("kept").select("product_code")


def related_products(spark: SparkSession, orders: DataFrame, products: DataFrame, warehouse: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` products that share most customers with each product, most first; ties by code.

    Each customer counts once for a pair of products, however often they bought them.
    The products of a customer who bought very many are dealt over several
    tasks, and pairs are counted within each task before they are shuffled.
    """
    def kept(df: DataFrame, name: str) -> DataFrame:
        sinks.overwrite_table(df, warehouse.table(name))
        return spark.read.schema(df.schema).parquet(warehouse.table(name))

    # Stored tables on both sides let the join be split at a product that nearly every customer buys.
    bought = kept(orders.select("user_uuid", "product_code").dropna().distinct(), "purchases")
    bought = kept(bought.join(kept(on_sale(products), "products_on_sale"), "product_code"), "purchases_on_sale")
    parts = bought.groupBy("user_uuid").agg(F.floor(F.count(F.lit(1)) / PART + 1).alias("parts")).where("parts > 1")
    dealt = bought.join(parts, "user_uuid", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = dealt.select("user_uuid", F.pmod(F.xxhash64("product_code"), "parts").alias("part"), F.col("product_code").alias("a"))
    other = dealt.select("user_uuid", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_code").alias("b"))
    pairs = one.join(other, ["user_uuid", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("customers"))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product_code"), F.col("b").alias("related_product_code"), "customers"),
        F.struct(F.col("b").alias("product_code"), F.col("a").alias("related_product_code"), "customers"),
    )))
    best = Window.partitionBy("product_code").orderBy(F.col("customers").desc(), "related_product_code")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("product_code", "rank", "related_product_code", "customers")
