"""Business reports over the star schema.

Sales of a fact row are the product price rounded to cents (exact
decimal) times the quantity. Joins are inner, so fact rows whose keys find
no dimension row drop out, and a fact row counts once per matching
dimension row.

Plans aggregate before they join wherever the grouping allows: the fact is
first reduced to (key, partial sums) with a map-side combine, so a hot key
(the web store holds a large share of all sales) never lands whole in one
join task, and dimension joins only see the reduced rows. Join strategies
are left to the optimizer and to adaptive execution, which broadcasts a
side only when its measured size is under the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_day_ok, clock_seconds

MONEY = "decimal(30,2)"
SALES = "decimal(38,4)"


def _price(products: DataFrame) -> DataFrame:
    return products.select("product_code", F.col("product_price").cast(MONEY).alias("price"))


def _desc_then(*keys: str, value: str):
    return [F.col(value).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def stores_by_country(stores: DataFrame) -> DataFrame:
    """Number of stores per country code, most first."""
    return (
        stores.groupBy(F.col("country_code").alias("country"))
        .agg(F.count(F.lit(1)).alias("total_no_stores"))
        .orderBy(F.col("total_no_stores").desc(), F.col("country").asc_nulls_last())
    )


def top_localities(stores: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` localities with the most stores."""
    return (
        stores.groupBy("locality")
        .agg(F.count(F.lit(1)).alias("total_no_stores"))
        .orderBy(F.col("total_no_stores").desc(), F.col("locality").asc_nulls_last())
        .limit(k)
    )


def _sales_by_date_part(orders: DataFrame, products: DataFrame, dates: DataFrame, parts: list[str]) -> DataFrame:
    """Sales summed by date parts: join dates, reduce to (parts, product), then price."""
    by_date = orders.where(F.col("product_code").isNotNull() & F.col("date_uuid").isNotNull())
    timed = by_date.join(dates.select("date_uuid", *parts), "date_uuid")
    qty = timed.groupBy(*parts, "product_code").agg(F.sum("product_quantity").alias("qty"))
    priced = qty.join(_price(products), "product_code")
    return priced.groupBy(*parts).agg(F.sum(F.col("price") * F.col("qty")).cast(SALES).alias("total_sales"))


def top_sales_months(orders: DataFrame, products: DataFrame, dates: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` calendar months with the highest sales, all years pooled."""
    sales = _sales_by_date_part(orders, products, dates, ["month"])
    return (
        sales.orderBy(F.col("total_sales").desc(), F.col("month").asc())
        .limit(k)
        .select("total_sales", F.col("month").cast("string").alias("month"))
    )


def top_year_months(orders: DataFrame, products: DataFrame, dates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (year, month) pairs with the highest sales overall."""
    sales = _sales_by_date_part(orders, products, dates, ["year", "month"])
    return (
        sales.orderBy(F.col("total_sales").desc(), F.col("year").asc(), F.col("month").asc())
        .limit(k)
        .select(
            "total_sales",
            F.col("year").cast("string").alias("year"),
            F.col("month").cast("string").alias("month"),
        )
    )


def sales_trend(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales of every month, months without any included, against the same month a year earlier."""
    month = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)).alias("month_start")
    sales = _sales_by_date_part(orders, products, dates, ["year", "month"]).select(month, "total_sales")
    ends = sales.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last")).where("first is not null")
    months = ends.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start"))
    # From here on there is one row for each month, some hundreds in all.
    every = months.join(sales, "month_start", "left").select("month_start", F.coalesce("total_sales", F.lit(0)).cast(SALES).alias("total_sales"))
    before = F.lag("total_sales", 12).over(Window.orderBy("month_start"))
    now, then = F.col("total_sales"), F.col("previous_year_sales")
    # Hundredths of a percent in whole numbers: exact, and half a hundredth goes away from zero.
    twice = F.abs(now - then) * 20000 + then
    whole = (twice - twice % (then * 2)) / (then * 2)
    change = F.when(then > 0, (F.signum(now - then).cast("int") * whole / 100).cast("decimal(38,2)"))
    return every.withColumn("previous_year_sales", before).withColumn("change_percent", change).orderBy("month_start")


def _channel(store_code):
    return F.when(store_code.startswith("WEB"), F.lit("Web")).otherwise(F.lit("Offline"))


def sales_by_channel(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Sale count and units sold for web and offline stores."""
    per_store = (
        orders.where(F.col("store_code").isNotNull())
        .groupBy("store_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("product_quantity").alias("qty"))
    )
    joined = per_store.join(stores.select("store_code"), "store_code")
    return joined.groupBy(_channel(F.col("store_code")).alias("location")).agg(
        F.sum("n").cast("long").alias("numbers_of_sales"),
        F.sum("qty").cast("decimal(38,2)").alias("product_quantity_count"),
    ).select("numbers_of_sales", "product_quantity_count", "location")


def _sales_by_store(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per store code (null and unknown codes kept) over fact joined to products."""
    qty = (
        orders.where(F.col("product_code").isNotNull())
        .groupBy("store_code", "product_code")
        .agg(F.sum("product_quantity").alias("qty"))
    )
    priced = qty.join(_price(products), "product_code")
    return priced.groupBy("store_code").agg(F.sum(F.col("price") * F.col("qty")).alias("sales"))


def store_type_share(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per store type and its share of all sales.

    The denominator is the sales of the fact joined to products only,
    without the store join, so sales at unknown store codes make the
    shares add up to less than 100.

    One pass: per-store sales (already partitioned by store code) are
    left-joined to the stores; a store code counts in the denominator once,
    however many store rows share it, and in the numerator of every store
    type it matches. The total is then taken over the per-type result,
    which has one row per store type.
    """
    per_store = _sales_by_store(orders, products)
    typed = stores.select("store_code", "store_type", F.lit(True).alias("matched"))
    joined = per_store.join(typed, "store_code", "left")
    first = F.row_number().over(Window.partitionBy("store_code").orderBy(F.col("store_type").asc_nulls_last()))
    per_type = (
        joined.withColumn("first", first == 1)
        .groupBy("store_type", "matched")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(F.when(F.col("first"), F.col("sales"))).alias("once"),
        )
        .withColumn("all_sales", F.sum("once").over(Window.partitionBy()).cast("decimal(24,4)"))
        .where(F.col("matched").isNotNull())
    )
    share = F.round(F.col("total_sales").cast("decimal(24,4)") * F.lit(100) / F.col("all_sales"), 2)
    return (
        per_type.select("store_type", F.col("sales").cast(SALES).alias("total_sales"), "all_sales")
        .select("store_type", "total_sales", share.cast("decimal(38,2)").alias("percentage_total"))
        .orderBy(F.col("total_sales").desc(), F.col("store_type").asc_nulls_last())
    )


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Total staff of the stores in each country, most first."""
    return (
        stores.groupBy("country_code")
        .agg(F.sum("staff_numbers").cast("long").alias("total_staff"))
        .orderBy(F.col("total_staff").desc(), F.col("country_code").asc_nulls_last())
    )


def country_store_type_sales(
    orders: DataFrame, products: DataFrame, stores: DataFrame, country: str = "DE"
) -> DataFrame:
    """Sales per store type within one country, lowest first."""
    per_store = _sales_by_store(orders, products)
    local = stores.where(F.col("country_code") == country).select("store_code", "store_type")
    return (
        per_store.join(local, "store_code")
        .groupBy("store_type")
        .agg(F.sum("sales").cast(SALES).alias("total_sales"))
        .select("total_sales", "store_type", F.lit(country).alias("country_code"))
        .orderBy(F.col("total_sales").asc(), F.col("store_type").asc_nulls_last())
    )


GAP_STYLES = {
    "script": "hours: %02d, minutes: %02d, seconds: %02d, milliseconds: %03d",
    "notebook": "%02d hours, %02d minutes, %02d seconds, %03d milliseconds",
}


def sale_gap_by_year(orders: DataFrame, dates: DataFrame, k: int = 5, style: str = "script") -> DataFrame:
    """The ``k`` years with the longest mean time between consecutive sales.

    Consecutive gaps telescope, so their mean is (latest - earliest) /
    (sales - 1): three partial aggregates per year instead of a sort of
    every sale of a year inside one task, which would put a whole year
    (a twentieth of all sales) in one task. Times are zone-free; sales with
    an impossible clock time or day are skipped, and years with one sale
    drop out. The text shows total whole hours and truncated milliseconds.
    """
    d = dates.select(
        "date_uuid",
        F.col("year"),
        F.when(
            calendar_day_ok(F.col("year"), F.col("month"), F.col("day")),
            F.unix_date(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))).cast("long"),
        ).alias("epoch_day"),
        clock_seconds(F.col("timestamp")).alias("second_of_day"),
    ).where(F.col("epoch_day").isNotNull() & F.col("second_of_day").isNotNull())
    sale_us = (F.col("epoch_day") * 86400 + F.col("second_of_day")) * 1_000_000
    # One row per sale time with its number of fact rows: the join then
    # moves each sale time once, however many order lines share it.
    lines = orders.where(F.col("date_uuid").isNotNull()).groupBy("date_uuid").agg(
        F.count(F.lit(1)).alias("lines")
    )
    sales = lines.join(d, "date_uuid")
    per_year = (
        sales.groupBy("year")
        .agg(F.min(sale_us).alias("first_us"), F.max(sale_us).alias("last_us"), F.sum("lines").alias("n"))
        .where(F.col("n") > 1)
    )
    span = F.col("last_us") - F.col("first_us")
    per_ms = (F.col("n") - 1) * 1000
    # Whole milliseconds of the mean, by exact integer division.
    total_ms = ((span - span % per_ms) / per_ms).cast("long")
    text = F.format_string(
        GAP_STYLES[style],
        F.floor(total_ms / 3_600_000).cast("long"),
        (F.floor(total_ms / 60_000) % 60).cast("long"),
        (F.floor(total_ms / 1000) % 60).cast("long"),
        (total_ms % 1000).cast("long"),
    )
    return (
        per_year.select(
            F.col("year").cast("int").alias("year"),
            (span.cast("double") / (F.col("n") - 1)).alias("mean_us"),
            text.alias("actual_time_taken"),
        )
        .orderBy(F.col("mean_us").desc(), F.col("year").asc())
        .limit(k)
        .select("year", "actual_time_taken")
    )
