"""Lookups, the sales trend and column profiles on small made-up tables."""

from __future__ import annotations

from datetime import date

import pandas as pd

from tillstar.operators.profile import profile_columns
from tillstar.plans import catalog, mart, reports


def test_values_count_only_if_all_rows_agree(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), ("b", None, "x"), ("b", 2, "x"), ("c", None, None), (None, 5, "z")]
    found = mart.agreed(spark.createDataFrame(rows, "key string, n int, t string"), "key")
    assert sorted(map(tuple, found.collect())) == [("a", 1, None), ("b", None, "x"), ("c", None, None)]


def test_trend_fills_months_and_rounds_away_from_zero(spark):
    sales = [("a", 1999, 12, "800"), ("b", 2000, 12, "801"), ("c", 2001, 12, "800.9"), ("d", 2002, 11, "0")]
    orders = spark.createDataFrame([(d, "p", q) for d, *_, q in sales], "date_uuid string, product_code string, q string")
    orders = orders.selectExpr("date_uuid", "product_code", "cast(q as decimal(10,2)) as product_quantity")
    dates = spark.createDataFrame([s[:3] for s in sales], "date_uuid string, year long, month long")
    products = spark.createDataFrame([("p", 1.0)], "product_code string, product_price double")
    found = {r.month_start: r for r in reports.sales_trend(orders, products, dates).collect()}
    assert len(found) == 36 and found[date(2000, 1, 1)].total_sales == 0
    changes = {y: found[date(y, 12, 1)].change_percent for y in (1999, 2000, 2001)}
    # 1 / 800 is 0.125 %, and -0.1 / 801 is -0.0125 %.
    assert {y: c if c is None else str(c) for y, c in changes.items()} == {1999: None, 2000: "0.13", 2001: "-0.01"}
    assert found[date(2001, 11, 1)].change_percent is None and reports.sales_trend(orders.limit(0), products, dates).collect() == []


def test_profile_against_exact_counts(spark, data_root):
    profile = {(r.table_name, r.column_name): r for r in catalog.source_profile(spark, f"{data_root}/sf0.1").collect()}
    for name in ("legacy_users", "orders_table"):
        table = pd.read_parquet(f"{data_root}/sf0.1/{name}.parquet")
        for column in table.columns:
            row, values = profile[name, column], table[column]
            assert (row.input_rows, row.non_null_rows) == (len(table), values.notna().sum())
            assert abs(row.distinct_values - values.nunique()) <= 0.05 * values.nunique()


def test_profile_of_placeholders_and_of_no_rows(spark):
    df = spark.createDataFrame([(" NULL\t", 1), ("", 2), ("null ", None), ("Nan", 2), (None, 2)], "t string, n int")
    assert [tuple(r)[1:] for r in profile_columns(df, "x").collect()] == [("t", 5, 4, 3, 4.0), ("n", 5, 4, 0, 2.0)]
    assert [tuple(r)[1:] for r in profile_columns(df.limit(0), "x").collect()] == [("t", 0, 0, 0, 0.0), ("n", 0, 0, 0, 0.0)]
