"""Load jobs: one pass, counts, side outputs, reruns and key audits."""

from __future__ import annotations

from tillstar.operators import contracts as C
from tillstar.operators import integrity
from tillstar.operators.conform import conform_types, max_lengths, target, varchar
from tillstar.plans import catalog, jobs, star
from tillstar.sources.extracts import Extracts


def test_process_dataset_counts_and_outputs(spark, scratch, data_root):
    odd = f"{data_root}/odd"
    users = Extracts(spark, odd).users()
    wh = jobs.Warehouse(scratch)
    counts = jobs.load_users(spark, users, wh)
    assert counts.input_rows == users.count()
    assert counts.valid_rows == star.clean_users(users).count()
    loaded = spark.read.parquet(wh.table("dim_users"))
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, star.clean_users(users).collect()))
    rejects = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(wh.rejects("users"))
    assert rejects.count() == counts.rejected_rows
    errors = spark.read.parquet(wh.errors("users"))
    assert errors.select("index").distinct().count() == counts.rejected_rows
    again = jobs.load_users(spark, users, wh)
    assert again == counts
    assert spark.read.parquet(wh.table("dim_users")).count() == counts.valid_rows


def test_build_star_registers_views_and_balances(spark, data_root):
    odd = f"{data_root}/odd"
    rows = {r.table_name: r for r in catalog.build_star(spark, odd).collect()}
    assert set(rows) == set(jobs.STAR_TABLES)
    assert all(r.input_rows == r.loaded_rows + r.rejected_rows for r in rows.values())
    assert spark.sql("select count(*) from orders_table").first()[0] == rows["orders_table"].loaded_rows
    again = {r.table_name: r for r in catalog.build_star(spark, odd).collect()}
    assert again == rows


def test_key_audits_find_planted_faults(spark):
    dim = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    pk = {(r.key_value, r.rows) for r in integrity.primary_key_audit([("d", "k", dim)]).collect()}
    assert pk == {("a", 2), (None, 1)}
    fact = spark.createDataFrame([("a", "x"), ("z", "x"), ("z", None), (None, "y")], "k string, j string")
    dim2 = spark.createDataFrame([("x",)], "j string")
    fk = {(r.fact_column, r.key_value, r.fact_rows) for r in integrity.foreign_key_audit(
        fact, [("k", "d", dim, "k"), ("j", "d2", dim2, "j")]).collect()}
    assert fk == {("k", "z", 2), ("j", "y", 1)}


def test_card_mismatch_and_unknown_members(spark):
    fact = spark.createDataFrame([("4000-1",), ("4000-1",), ("99",), ("40001",)], "card_number string")
    cards = spark.createDataFrame([("40001",)], "card_number string")
    got = {r.repairable: (r.orphan_rows, r.orphan_values) for r in integrity.card_key_mismatch(fact, cards).collect()}
    assert got == {True: (2, 1), False: (1, 1)}
    stores = spark.createDataFrame(
        [(1, "S1", "Local")], "index long, store_code string, store_type string"
    )
    orders = spark.createDataFrame([("S1",), ("S9",), ("S9",), (None,)], "store_code string")
    out = integrity.add_unknown_members(stores, orders).collect()
    assert sorted(r.store_code for r in out) == ["S1", "S9"]
    assert [r.store_type for r in out if r.store_code == "S9"] == ["Unknown"]


def test_conform_types_reports_and_casts(spark):
    df = spark.createDataFrame(
        [("3770dde0-6ab7-43ef-86b1-aa67538d0309", "abc", 40000.0, "2020-01-01"),
         ("bad", "abcdef", 1.5, None), (None, None, 3.0, None)],
        "u string, code string, q double, d string",
    )
    report, conformed = conform_types(
        spark, df, [target("u", "UUID"), varchar("code", 4), target("q", "SMALLINT"), varchar("d")]
    )
    rows = {r.column_name: (r.target_type, r.failed) for r in report.collect()}
    assert rows == {"u": ("UUID", 1), "code": ("VARCHAR(4)", 1), "q": ("SMALLINT", 2), "d": ("VARCHAR(10)", 0)}
    assert dict(conformed.dtypes)["q"] == "double"
    assert max_lengths(df, ["code", "d"]).collect()[0].max_length == 6


def test_duplicate_order_lines_against_brute_force(spark, data_root):
    import collections

    import pandas as pd

    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        counts = collections.Counter(pd.read_parquet(f"{folder}/orders_table.parquet")["level_0"].tolist())
        expected = {(int(k), n) for k, n in counts.items() if n > 1}
        got = {(r.level_0, r.copies) for r in catalog.duplicate_order_lines(spark, folder).collect()}
        assert got == expected and got
