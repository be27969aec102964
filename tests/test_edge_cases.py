"""Cases at the edges of jobs, readers and contracts, with made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from column_cases import apply
from pyspark.sql import functions as F

from tillstar.functions import uuids
from tillstar.operators import contracts as C
from tillstar.operators.validate import Contract, Field, Outcome, split
from tillstar.plans import catalog, jobs, reports
from tillstar.plans.star import clean_orders, clean_stores
from tillstar.session import warehouse_root
from tillstar.sources.database import read_table
from tillstar.sources.extracts import RAW_SCHEMAS, Extracts
from tillstar.sources.json_document import read_column_document
from tillstar.sources.rest import fetch_records, parse_store_records, replay_responses
from tillstar.streaming.validate import file_stream, run_validation


def test_each_contract_applies_its_own_rules(spark):
    numbers = spark.range(6).toDF("v")
    for least in range(5):
        rule = lambda r, least=least: Outcome(r["v"], r["v"] > least)
        valid, rejected, _ = split(Contract("numbers", (Field("v", "long", rule, "too small", "long"),)), numbers)
        assert sorted(r.v for r in valid.collect()) == list(range(least + 1, 6))
        assert rejected.count() == least + 1


def test_stream_reads_a_table_of_several_files(spark, data_root, scratch):
    orders = spark.read.schema(RAW_SCHEMAS["orders_table"]).parquet(f"{data_root}/odd/orders_table.parquet")
    orders.repartition(3).write.parquet(f"{scratch}/in/orders_table.parquet")
    stream = file_stream(spark, f"{scratch}/in", RAW_SCHEMAS["orders_table"], pattern="orders_table*.parquet")
    valid = run_validation(spark, stream, C.ORDERS, f"{scratch}/sink", f"{scratch}/progress")
    assert sorted(map(tuple, valid.collect())) == sorted(map(tuple, clean_orders(orders).collect()))


def test_the_star_loads_with_an_empty_source(spark, data_root, scratch):
    x = Extracts(spark, f"{data_root}/odd")
    sources = {
        "users": x.users().limit(0), "cards": x.cards(), "store_responses": x.store_responses(),
        "products": x.products(), "date_entries": x.date_entries(), "orders": x.orders(),
    }
    loaded = {r.table_name: r for r in jobs.build_star(spark, sources, jobs.Warehouse(scratch)).collect()}
    assert tuple(loaded["dim_users"])[1:] == (0, 0, 0)
    assert spark.read.parquet(f"{scratch}/tables/dim_users").count() == 0
    assert loaded["orders_table"].loaded_rows > 0
    assert not os.listdir(f"{scratch}/staging/users")


STORE = {
    "index": 1, "address": "1 Made-up Street", "longitude": "1.5", "lat": None, "locality": "Town", "store_code": "TO-1",
    "staff_numbers": "30", "opening_date": "2001-02-03", "store_type": "Local", "latitude": "51.5", "country_code": "GB", "continent": "Europe",
}


def _stores(spark, *changes):
    rows = [(i, 1, 200, None, json.dumps(STORE | {"index": i} | c)) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["store_responses"])


def test_lenient_latitude_is_judged_after_merging(spark):
    log = _stores(spark, {"latitude": "junk", "lat": "51.5"}, {"latitude": "junk"}, {"latitude": "N/A"})
    found = {r["index"]: r.latitude for r in clean_stores(log, lenient=True).collect()}
    assert found == {0: 51.5, 2: None}


def test_a_staff_count_must_be_text(spark):
    assert [r["index"] for r in clean_stores(_stores(spark, {}, {"staff_numbers": 30})).collect()] == [0]


def test_uuid_prefix_in_any_case(spark):
    bare = "2848d952-38f5-41fa-bbfd-2abf01b341de"
    assert apply(spark, uuids.normalize_uuid, [f"URN:UUID:{bare.upper()}", f"urn:uuid:{bare}"]) == [bare, bare]


def test_a_huge_price_is_summed_exactly(spark):
    products = spark.createDataFrame([("P1", 1e17)], "product_code string, product_price double")
    orders = spark.createDataFrame([("P1", "d1", 2)], "product_code string, date_uuid string, q int").select(
        "product_code", "date_uuid", F.col("q").cast("decimal(10,2)").alias("product_quantity"))
    dates = spark.createDataFrame([("d1", 3, 2020)], "date_uuid string, month long, year long")
    total = reports.top_sales_months(orders, products, dates).first()["total_sales"]
    assert total == 2 * 10**17


def test_documents_with_equal_labels_keep_their_rows(spark, scratch):
    for i in range(2):
        with open(f"{scratch}/{i}.json", "w") as f:
            json.dump({"a": {"0": f"x{i}", "1": f"y{i}"}}, f)
    found = read_column_document(spark, scratch, ["a"]).collect()
    assert sorted(map(tuple, found)) == [("0", "x0"), ("0", "x1"), ("1", "y0"), ("1", "y1")]


def test_a_live_fetch_can_be_loaded(spark, scratch):
    bodies = [json.dumps(STORE | {"index": i}) for i in range(3)]

    def endpoint(store: int) -> tuple[int, str]:
        """A made-up endpoint whose second store always fails."""
        return (500, "down") if store == 1 else (200, bodies[store])

    fetched = fetch_records(spark, 3, endpoint, delay=0)
    counts = jobs.load_stores(spark, fetched, jobs.Warehouse(scratch))
    assert (counts.valid_rows, counts.rejected_rows) == (2, 0)
    failures = spark.read.parquet(f"{scratch}/audits/store_fetch_failures").collect()
    assert [r.store_number for r in failures] == [1]


def test_output_folder_does_not_depend_on_the_working_directory(spark, scratch, monkeypatch):
    before = warehouse_root(spark, f"file://{scratch}", "job")
    monkeypatch.chdir(scratch)
    assert warehouse_root(spark, f"file://{scratch}", "job") == before


def test_a_table_without_rules_is_loaded_by_the_callers(spark, data_root):
    found = catalog.custom_contract(spark, f"{data_root}/odd").collect()
    assert len(found) == spark.read.parquet(f"{data_root}/odd/orders.parquet").count()
    assert all((r.side == "valid") == (r.failed_fields == []) for r in found)
    assert {r.side for r in found} == {"valid", "rejected"}


def test_numbers_stay_readable_in_a_fetch_but_are_no_text_for_a_store(spark):
    responses = _stores(spark, {}, {"staff_numbers": 30}, {"locality": 7}, {"locality": None})
    fetched = {r.store_number: r for r in parse_store_records(replay_responses(responses)).collect()}
    assert fetched[1].staff_numbers == "30" and fetched[2].locality == "7"
    for lenient in (False, True):
        assert sorted(r["index"] for r in clean_stores(responses, lenient).collect()) == [0, 3]


def test_a_database_table_is_read_in_ranges_that_cover_it():
    class Reader:
        """Stands in for a database connection: answers the query for bounds and notes the read."""

        def jdbc(self, url, table, **options):
            self.read = (url, table, options)
            return self

        def select(self, *_):
            return self

        def first(self):
            return self.bounds

    class Session:
        read = Reader()

    Session.read.bounds = (3, 90)
    read_table(Session, "orders", url="jdbc:x", partition_column="level_0", num_partitions=4)
    *_, options = Session.read.read
    assert (options["column"], options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("level_0", 3, 91, 4)
    Session.read.bounds = (None, None)
    read_table(Session, "orders", url="jdbc:x", partition_column="level_0", num_partitions=4)
    assert "column" not in Session.read.read[2]
