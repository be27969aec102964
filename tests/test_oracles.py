"""Each query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tillstar.plans import catalog
from tillstar.plans.oracle_sql import oracle_sql

TABLES = ("legacy_users", "card_details", "store_responses", "products_csv", "date_details", "orders_table")
ORDERED = {
    "top_sales_months", "top_year_months", "stores_by_country", "top_localities", "staff_by_country",
    "store_type_share", "country_store_type_sales", "sale_gap_by_year", "sale_gap_by_year_notebook", "sales_trend",
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(oracle_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_duckdb(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = getattr(catalog, name)(spark, folder)
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    names, expected = duckdb_rows(folder, oracle_sql()[name])
    if name == "error_records":
        # The message is free text; compare the row, field and input.
        got = [row[:3] for row in got]
        expected = [row[:3] for row in expected]
    assert df.columns == names
    if name in ORDERED:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
