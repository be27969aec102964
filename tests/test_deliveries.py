"""Merged deliveries, replayed rejects and streamed totals: the same result however input arrives and jobs stop."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tillstar.operators import contracts as C
from tillstar.plans import changes, deliveries, jobs, star
from tillstar.plans.replay import Replay
from tillstar.sources import sinks
from tillstar.sources.extracts import RAW_SCHEMAS, Extracts
from tillstar.streaming.totals import start_store_totals, store_totals
from tillstar.streaming.validate import file_stream


class Stopped(Exception):
    pass


def _stop(*_, **__):
    raise Stopped


def _rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_deliveries_merge_to_the_same_fact(spark, scratch, data_root, monkeypatch):
    monkeypatch.setattr(deliveries, "SLICE", 3000)
    orders = Extracts(spark, f"{data_root}/odd").orders()
    first, second, third = orders.where("level_0 < 7000"), orders.where("level_0 >= 5000 and level_0 < 9500"), orders.where("level_0 >= 9000")
    expected = _rows(star.clean_orders(orders).distinct())
    warehouse = jobs.Warehouse(f"{scratch}/fact")
    for name, part in (("late", third), ("first", first), ("second", second), ("first", first)):
        deliveries.merge_delivery(spark, part, warehouse, name)
    assert _rows(deliveries.read_fact(spark, warehouse)) == expected


def test_a_merge_shuffles_whole_lines_once_and_writes_them_compactly(spark, scratch, data_root, monkeypatch):
    plans, dedupe = [], deliveries.one_row_for_each_line

    def noted(orders):
        lines = dedupe(orders)
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return lines

    monkeypatch.setattr(deliveries, "one_row_for_each_line", noted)
    warehouse = jobs.Warehouse(f"{scratch}/fact")
    deliveries.merge_delivery(spark, Extracts(spark, f"{data_root}/odd").orders(), warehouse, "a")
    assert [(p.count("Exchange "), "rangepartitioning(level_0" in p) for p in plans] == [(1, True)]
    files = [f.name for f in Path(scratch).rglob("*.parquet") if "tables" in f.parts]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_a_merge_that_was_stopped_is_finished_by_the_next(spark, scratch, monkeypatch):
    line = {"index": 1, "date_uuid": "0" * 32, "user_uuid": "0" * 32, "card_number": "1234567890", "product_quantity": 1.0}

    def rows(*numbers, **changed):
        return spark.createDataFrame([{**line, "level_0": n, **changed} for n in numbers], RAW_SCHEMAS["orders_table"])

    warehouse = jobs.Warehouse(f"{scratch}/fact")
    deliveries.merge_delivery(spark, rows(1, 2), warehouse, "a")
    with monkeypatch.context() as stopping:
        reached = changes.Change._reached
        stopping.setattr(changes.Change, "_reached", lambda self, step, n: reached(self, step, n) if step == "ready" else _stop())
        with pytest.raises(Stopped):
            deliveries.merge_delivery(spark, rows(2, 3, product_quantity=5.0), warehouse, "b")
        stopping.setattr(changes.Change, "_reached", _stop)
        with pytest.raises(Stopped):
            deliveries.merge_delivery(spark, rows(4), warehouse, "c")
    # The second delivery was whole, the third is delivered again; one row has no line number and can't be merged.
    deliveries.merge_delivery(spark, rows(4, None), warehouse, "c")
    found = {r.level_0: int(r.product_quantity) for r in deliveries.read_fact(spark, warehouse).collect()}
    assert found == {1: 1, 2: 5, 3: 5, 4: 1}
    assert spark.read.parquet(f"{warehouse.root}/deliveries/c/errors/orders").first().field == "level_0"


def test_replay_loads_what_passes_now_once(spark, scratch, data_root, monkeypatch):
    raw = star.product_cells(Extracts(spark, f"{data_root}/odd").products())
    warehouse = jobs.Warehouse(f"{scratch}/products")
    jobs.load_products(spark, raw, warehouse)
    before = spark.read.parquet(warehouse.table("dim_products")).count()
    replay = Replay(spark, C.PRODUCTS_AMENDED, warehouse, "dim_products", RAW_SCHEMAS["products_csv"], star.with_weight_class)
    with monkeypatch.context() as stopping:
        put = sinks.write_quarantine
        stopping.setattr(sinks, "write_quarantine", lambda df, path: put(df, path) if "staged" in path else _stop())
        with pytest.raises(Stopped):
            replay.run()
    replay.resume()
    expected = _rows(star.with_weight_class(star.valid(C.PRODUCTS_AMENDED, raw)))
    assert _rows(spark.read.parquet(warehouse.table("dim_products"))) == expected and len(expected) > before
    assert replay.run().count() == 0
    assert _rows(spark.read.parquet(warehouse.table("dim_products"))) == expected
    rejected = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(warehouse.rejects("products"))
    assert rejected.count() == raw.count() - len(expected)


def test_grouped_prices(spark):
    prices = ["£1,299.00", "1,000,000", "£12,99", "£1299,000", "£,100", "£5.5"]
    raw = spark.createDataFrame([(p,) for p in prices], "product_price string")
    rule = next(f.rule for f in C.PRODUCTS_AMENDED.fields if f.name == "product_price")
    assert [r[0] for r in raw.select(rule({"product_price": raw.product_price}).value).collect()] == [1299.0, 1e6, None, None, None, 5.5]


def test_streamed_totals_survive_stops(spark, scratch, data_root, monkeypatch):
    odd = Extracts(spark, f"{data_root}/odd")
    products, landing = star.clean_products(odd.products()), Path(scratch, "landing")
    landing.mkdir()
    for i, part in enumerate(odd.orders().randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(f"{scratch}/part{i}")
        shutil.copy(next(Path(scratch, f"part{i}").glob("*.parquet")), landing / f"orders_{i}.parquet")
        stream = file_stream(spark, str(landing), RAW_SCHEMAS["orders_table"])
        if i == 1:
            with monkeypatch.context() as stopping:
                put = sinks.overwrite_table
                stopping.setattr(sinks, "overwrite_table", lambda df, path: put(df, path) if path.endswith("prices") else _stop())
                with pytest.raises(Exception, match="Stopped"):
                    start_store_totals(stream, products, f"{scratch}/totals").awaitTermination()
        start_store_totals(stream, products, f"{scratch}/totals").awaitTermination()
    start_store_totals(stream, products, f"{scratch}/whole").awaitTermination()
    found = store_totals(spark, f"{scratch}/totals")
    assert _rows(found) == _rows(store_totals(spark, f"{scratch}/whole"))
    joined = star.clean_orders(odd.orders()).join(products, "product_code")
    assert found.agg({"numbers_of_sales": "sum"}).first()[0] == joined.count() > 0
    assert store_totals(spark, f"{scratch}/nothing").collect() == []
