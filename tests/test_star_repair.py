"""Repair of the star, related products and nearest stores, beyond what their DuckDB statements compare."""

from __future__ import annotations

import math
import random

import pytest

from tillstar.operators.nearest import EARTH_KM, nearest_places
from tillstar.plans import catalog, jobs, related, repair
from tillstar.session import warehouse_root


def rows(df):
    return sorted(map(repr, df.collect()))


def test_repaired_star_passes_its_audits_and_stays_as_it_is(spark, data_root, scratch):
    source = f"{data_root}/odd"
    changes = catalog.repair_star(spark, source).collect()
    assert sum(r.merged_rows for r in changes) and sum(r.added_rows for r in changes)
    wh = jobs.Warehouse(warehouse_root(spark, source, "repair_star"))
    loaded, repaired = ({n: spark.read.parquet(at(n)) for n in jobs.STAR_TABLES} for at in (wh.table, wh.repaired))
    assert not jobs.audit_primary_keys(repaired).count() and not jobs.audit_foreign_keys(repaired).count()
    assert rows(loaded["orders_table"].drop("card_number")) == rows(repaired["orders_table"].drop("card_number"))
    again = repair.repair_star(spark, repaired, jobs.Warehouse(scratch)).collect()
    assert not any(r.merged_rows or r.added_rows or r.relinked_rows for r in again)
    for name in jobs.STAR_TABLES:
        assert rows(repaired[name]) == rows(spark.read.parquet(jobs.Warehouse(scratch).repaired(name)))


def test_only_rows_whose_key_repeats_are_grouped(spark, scratch):
    loaded = spark.createDataFrame([("a", 1, None), ("b", 1, 5), ("b", 2, 5), (None, 3, 3), (None, 3, 3)], "k string, x int, y int")
    merged, before, keys = repair.merge_repeated(spark, loaded, "k", f"{scratch}/repeated")
    assert (before, keys) == (5, 2)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, merged.collect())) == [("a", 1, None), ("b", None, 5)]


@pytest.mark.parametrize("part", [1, 3, 1000])
def test_every_product_of_a_busy_customer_counts(spark, scratch, monkeypatch, part):
    monkeypatch.setattr(related, "PART", part)
    bought = {"all": "abcdefgh", "two": "ab", "one": "c", "gone": "az"}
    orders = spark.createDataFrame([(u, p) for u, ps in bought.items() for p in ps * 2] + [("x", None)], "user_uuid string, product_code string")
    state = [(p, "Still_avaliable") for p in "abcdefghz"] + [("z", "Removed"), (None, "Removed")]
    products = spark.createDataFrame(state, "product_code string, removed string")
    found = related.related_products(spark, orders, products, jobs.Warehouse(scratch), k=3).collect()
    assert len(found) == 8 * 3
    assert [tuple(r)[1:] for r in sorted(found) if r.product_code == "b"] == [(1, "a", 2), (2, "c", 1), (3, "d", 1)]


def test_nearest_places_equal_a_full_search(spark):
    chance = random.Random(3)
    at = [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(60)]
    at += [(50 + chance.gauss(0, 1e-3), 8 + chance.gauss(0, 1e-3)) for _ in range(60)]
    at += [(0.0, 180.0), (-0.0, -180.0), (90.0, 5.0), (90.0, -70.0), (10.0, 10.0), (10.0, 10.0), (10.0, 10.0)]
    bad = [(None, 1.0), (91.0, 0.0), (0.0, float("nan")), (5.0, 181.0)]
    places = spark.createDataFrame([(i, *p) for i, p in enumerate(at + bad)], "id long, lat double, lon double")
    found = {r.id: (r.nearest, r.km) for r in nearest_places(places, "id", "lat", "lon").collect()}
    assert sorted(found) == list(range(len(at)))

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
        return 2 * EARTH_KM * math.asin(min(1, math.sqrt(h)))

    for i, place in enumerate(at):
        assert found[i][1] == pytest.approx(min(km(place, other) for j, other in enumerate(at) if j != i), abs=1e-7)
    assert [found[i] for i in range(len(at) - 7, len(at))] == [(121, 0), (120, 0), (123, 0), (122, 0), (125, 0), (124, 0), (124, 0)]
    assert nearest_places(places.where("id = 0"), "id", "lat", "lon").collect() == []
