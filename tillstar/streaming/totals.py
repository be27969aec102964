"""Sales totals of each store, kept current while orders arrive as a stream.

Spark keeps a count and a sum for each store in the query's checkpoint,
together with the files that they include. A batch that was stopped is run again
on the totals from before it, so each order row counts once. After every batch
the table of totals is replaced whole; it has one row for each store code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.contracts import ORDERS
from tillstar.plans.changes import read_if_any
from tillstar.plans.reports import MONEY, SALES
from tillstar.sources import sinks

TOTALS = "store_code string, numbers_of_sales long, total_sales decimal(38,4)"


def start_store_totals(orders: DataFrame, products: DataFrame, folder: str) -> StreamingQuery:
    """Add all raw ``orders`` that have arrived to the totals in ``folder``.

    Orders count at the prices of ``products`` (clean rows), once for each
    product row with their code; orders without one don't count.
    """
    prices = products.select("product_code", F.col("product_price").cast(MONEY).alias("price"))
    # Validated once, not again for every batch.
    sinks.overwrite_table(prices, f"{folder}/prices")
    held = products.sparkSession.read.schema(prices.schema).parquet(f"{folder}/prices")
    sold = ORDERS.valid_rows(ORDERS.annotate(orders)).join(held, "product_code")
    sales = (F.col("price") * F.col("product_quantity")).cast(SALES)
    totals = sold.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("numbers_of_sales"), F.coalesce(F.sum(sales), F.lit(0)).cast(SALES).alias("total_sales")
    )

    def replace(batch: DataFrame, _: int) -> None:
        sinks.overwrite_table(batch, f"{folder}/totals")

    writer = totals.writeStream.outputMode("complete").foreachBatch(replace).trigger(availableNow=True)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the last batch."""
    return read_if_any(spark, f"{folder}/totals", TOTALS)
