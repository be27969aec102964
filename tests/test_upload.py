"""Uploading the star, with a stand-in for the database that notes what it is told."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tillstar.plans import catalog, jobs, upload
from tillstar.sources import sinks


class Noted:
    def __init__(self):
        self.tables, self.keys = [], []

    def replace(self, table, rows):
        self.tables.append((table, rows.count()))

    def add_key(self, *key):
        self.keys.append(key)


def _star(spark, dates):
    one = {name: spark.createDataFrame([("k",)], f"{key} string") for name, key in jobs.STAR_KEYS.items()}
    one["dim_date_times"] = spark.createDataFrame([(d,) for d in dates], "date_uuid string")
    fact = spark.createDataFrame([("k", "k", "k", "K", None), ("k", "k", "k", "K", "k")], ", ".join(f"{c} string" for c, _ in jobs.FACT_LINKS))
    return {**one, "orders_table": fact}


def test_only_keys_that_hold_are_set(spark):
    database = Noted()
    found = {(r.table_name, r.column_name): (r.violating_rows, r.added) for r in upload.upload_star(spark, _star(spark, ["k", "k", None]), database).collect()}
    assert database.tables[0] == ("orders_table", 2) and len(database.tables) == 6
    assert found["dim_date_times", "date_uuid"] == (3, False) and found["dim_users", "user_uuid"] == (0, True)
    # All its values are known, but the dimension has no primary key to refer to.
    assert found["orders_table", "date_uuid"] == (0, False)
    assert found["orders_table", "store_code"] == (2, False) and found["orders_table", "product_code"] == (0, True)
    assert ("orders_table", "product_code", "dim_products") in database.keys and ("dim_users", "user_uuid", None) in database.keys
    assert len(database.keys) == sum(added for _, added in found.values())


def test_an_upload_is_tried_three_times():
    tries = []

    def jdbc(*_, **__):
        tries.append(1)
        raise OSError("unreachable")

    with pytest.raises(OSError):
        sinks.overwrite_jdbc(SimpleNamespace(write=SimpleNamespace(jdbc=jdbc)), "jdbc:x", "t", {}, delay=0)
    assert len(tries) == 3


def test_statements_for_types_and_keys(monkeypatch):
    said = []
    monkeypatch.setattr(upload.JdbcDatabase, "_execute", lambda _, statement: said.append(statement))
    monkeypatch.setattr(sinks, "overwrite_jdbc", lambda *_: None)
    database = upload.JdbcDatabase(None, "jdbc:x", {})
    fields = [SimpleNamespace(name="a", metadata={"warehouse_type": "UUID"}), SimpleNamespace(name="b", metadata={})]
    database.replace("t", SimpleNamespace(schema=fields))
    database.add_key("t", "a", None)
    database.add_key("t", "a", "d")
    assert said == [
        'ALTER TABLE t ALTER COLUMN "a" TYPE UUID USING "a"::UUID', 'ALTER TABLE t ADD PRIMARY KEY ("a")',
        'ALTER TABLE t ADD FOREIGN KEY ("a") REFERENCES d ("a")',
    ]


def test_the_whole_star_is_uploaded_with_its_types(spark, data_root):
    database = Noted()
    keys = catalog.upload_star(spark, f"{data_root}/odd", database).collect()
    assert len(keys) == 10 and {t for t, n in database.tables if n} == set(jobs.STAR_TABLES)
    broken = {r.column_name: r.violating_rows for r in keys if r.key_type == "FOREIGN KEY"}
    audit = catalog.foreign_key_audit(spark, f"{data_root}/odd").groupBy("fact_column").sum("fact_rows").collect()
    assert broken == {c: 0 for c, _ in jobs.FACT_LINKS} | dict(map(tuple, audit))
