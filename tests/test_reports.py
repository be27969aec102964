"""Reports: hand-checked small stars and brute-force restatements."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.functions.dates import clock_seconds
from tillstar.plans import catalog, reports


def _star(spark):
    # Made-up star: three products (one code twice), four stores, dates, orders.
    products = spark.createDataFrame(
        [("P1", 1.0), ("P2", 2.5), ("P2", 3.0), ("P3", 9.999)], "product_code string, product_price double"
    )
    stores = spark.createDataFrame(
        [("WEB-1", "Web Portal", "GB", "a", 10), ("S1", "Local", "DE", "b", 5),
         ("S2", "Local", "DE", "b", 7), ("S3", "Outlet", "GB", None, 1)],
        "store_code string, store_type string, country_code string, locality string, staff_numbers long",
    )
    dates = spark.createDataFrame(
        [("d1", 2020, 1, 1, "00:00:00"), ("d2", 2020, 1, 1, "00:00:10"), ("d3", 2020, 2, 1, "00:00:00"),
         ("d4", 2021, 3, 1, "12:00:00"), ("d5", 2021, 2, 30, "10:00:00")],
        "date_uuid string, year long, month long, day long, timestamp string",
    )
    orders = spark.createDataFrame(
        [("d1", "P1", "WEB-1", Decimal("2.00")), ("d1", "P2", "S1", Decimal("1.00")),
         ("d2", "P2", "S2", None), ("d3", "P3", "S3", Decimal("1.00")), ("d4", "P1", "S9", Decimal("4.00")),
         ("d4", "P9", None, Decimal("1.00")), ("d5", "P1", "S1", Decimal("1.00"))],
        "date_uuid string, product_code string, store_code string, product_quantity decimal(10,2)",
    )
    return orders, products, stores, dates


def test_sales_by_month_counts_duplicate_dimension_rows(spark):
    orders, products, _, dates = _star(spark)
    rows = reports.top_sales_months(orders, products, dates).collect()
    # month 1: 2*1.00 + 1*(2.50 + 3.00) = 7.50; month 2: 1*10.00 + 1*1.00 (d5) = 11.00; month 3: 4*1.00
    assert [(r.month, r.total_sales) for r in rows] == [
        ("2", Decimal("11.0000")), ("1", Decimal("7.5000")), ("3", Decimal("4.0000"))
    ]


def test_store_type_share_uses_denominator_without_store_join(spark):
    orders, products, stores, _ = _star(spark)
    rows = {r.store_type: r for r in reports.store_type_share(orders, products, stores).collect()}
    # all sales: 2 + 5.5 + 10 + 4 + 1 = 22.5 ; Local: 5.5 + 1 = 6.5 ; Web: 2 ; Outlet: 10
    assert rows["Local"].total_sales == Decimal("6.5000")
    assert rows["Local"].percentage_total == Decimal("28.89")
    assert rows["Outlet"].percentage_total == Decimal("44.44")
    assert sum(r.percentage_total for r in rows.values()) < 100


def test_channels_and_store_counts(spark):
    orders, _, stores, _ = _star(spark)
    got = {r.location: (r.numbers_of_sales, r.product_quantity_count) for r in reports.sales_by_channel(orders, stores).collect()}
    assert got == {"Web": (1, Decimal("2.00")), "Offline": (4, Decimal("3.00"))}
    assert [tuple(r) for r in reports.stores_by_country(stores).collect()] == [("DE", 2), ("GB", 2)]
    assert [tuple(r) for r in reports.top_localities(stores, 2).collect()] == [("b", 2), ("a", 1)]
    assert [tuple(r) for r in reports.staff_by_country(stores).collect()] == [("GB", 11), ("DE", 12)][::-1]


def test_sale_gap_equals_mean_of_consecutive_gaps(spark, sf001):
    s = catalog._star(spark, sf001)
    fast = {r.year: r.actual_time_taken for r in reports.sale_gap_by_year(s.orders(), s.date_times(), k=100).collect()}
    d = s.date_times().where(
        F.expr("try_make_timestamp_ntz(year, month, day, 0, 0, 0) is not null")
    ).select("date_uuid", "year", "month", "day", clock_seconds(F.col("timestamp")).alias("sec")).where("sec is not null")
    sales = s.orders().join(d, "date_uuid").select(
        "year",
        ((F.unix_date(F.make_date("year", "month", "day")).cast("long") * 86400 + F.col("sec")) * 1000000).alias("us"),
    )
    w = Window.partitionBy("year").orderBy("us")
    gaps = sales.withColumn("nxt", F.lead("us").over(w)).where("nxt is not null").select("year", (F.col("nxt") - F.col("us")).alias("g"))
    slow = gaps.groupBy("year").agg(F.sum("g").alias("s"), F.count("g").alias("n")).collect()
    assert len(slow) == len(fast)
    for r in slow:
        ms = r.s // (r.n * 1000)
        text = "hours: %02d, minutes: %02d, seconds: %02d, milliseconds: %03d" % (
            ms // 3600000, (ms // 60000) % 60, (ms // 1000) % 60, ms % 1000)
        assert fast[r.year] == text


def test_notebook_style_matches_script_style(spark, sf001):
    a = catalog.sale_gap_by_year(spark, sf001).collect()
    b = catalog.sale_gap_by_year_notebook(spark, sf001).collect()
    assert [r.year for r in a] == [r.year for r in b]
    h, m, s, ms = [int(p.split(": ")[1]) for p in a[0].actual_time_taken.split(", ")]
    assert b[0].actual_time_taken == f"{h:02d} hours, {m:02d} minutes, {s:02d} seconds, {ms:03d} milliseconds"
