"""Contracts: accepting and rejecting rows, the split invariants and plan shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstar.operators import contracts as C
from tillstar.operators.validate import split, validate_split
from tillstar.plans import catalog, star
from tillstar.sources.extracts import RAW_SCHEMAS, USER_TEXT

GOOD_UUID = "3770dde0-6ab7-43ef-86b1-aa67538d0309"


def _users(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["legacy_users"])


def _user(index, **overrides):
    # Made-up person for the test.
    base = dict(
        first_name="Ada", last_name="Byron", date_of_birth="1990/01/01", company="Engines Ltd",
        email_address="ada@example.com", address="1 Lane\nTown", country="United Kingdom",
        country_code="GGB", phone_number="+44(0)1632 960123", join_date="01 January 2023",
        user_uuid=GOOD_UUID.upper(),
    )
    base.update(overrides)
    return (index, *[base[c] for c in USER_TEXT])


def test_three_users_split_one_valid_two_rejected(spark):
    raw = _users(spark, [
        _user(0),
        _user(1, user_uuid=GOOD_UUID[:-1] + "G"),
        _user(2, email_address="not-an-address", join_date="someday"),
    ])
    valid, rejected, errors = split(C.USERS, raw)
    v = valid.collect()
    assert len(v) == 1 and v[0]["index"] == 0
    assert v[0]["country_code"] == "GB" and v[0]["user_uuid"] == GOOD_UUID
    assert v[0]["date_of_birth"] == dt.date(1990, 1, 1) and v[0]["join_date"] == dt.date(2023, 1, 1)
    assert sorted(r["index"] for r in rejected.collect()) == [1, 2]
    assert rejected.where("index = 1").first()["user_uuid"] == GOOD_UUID[:-1] + "G"
    fields = {(r["index"], r["field"]) for r in errors.collect()}
    assert fields == {(1, "user_uuid"), (2, "email_address"), (2, "join_date")}


def test_validate_split_lists_failing_fields_in_order(spark):
    raw = _users(spark, [_user(0), _user(5, first_name="  ", user_uuid=None, country="Germany")])
    rows = {r["index"]: r for r in validate_split(C.USERS, raw, key="index").collect()}
    assert rows[0]["side"] == "valid" and rows[0]["failed_fields"] == []
    assert rows[5]["side"] == "rejected"
    assert rows[5]["failed_fields"] == ["first_name", "country_code", "user_uuid"]


def test_cards_contract(spark):
    rows = [
        ("1234-5678-9876-5432", "12/25", "VISA", "2020-01-01", 1),
        ("4000", "13/25", "VISA", "2020-01-01", 1),
        ("NULL", "01/30", "AMEX", "2020-01-01", 2),
        (None, "01/30", "AMEX", "2020-01-01", 2),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["card_details"])
    got = star.clean_cards(df).collect()
    assert [(r.card_number, r.expiry_date) for r in got] == [("1234567898765432", "12/25"), ("", "01/30")]
    assert got[0].date_payment_confirmed == dt.date(2020, 1, 1)


def test_orders_contract_quantities_and_projection(spark):
    good = "2848d952-38f5-41fa-bbfd-2abf01b341de"
    rows = [
        (0, 0, good, None, None, good, "4007401729373774", "S1", "P1", None, 1.5),
        (1, 1, good, None, None, good, "4007401729373774", None, None, None, None),
        (2, 2, good, None, None, good, "4007401729373774", "S1", "P1", None, -1.0),
        (3, 3, good, None, None, good, "4007401729373774", "S1", "P1", None, 1.505),
        (4, 4, good, None, None, good, "12345678", "S1", "P1", None, 0.0),
        (5, 5, good.upper().replace("-", "")[:10] + "-" + good.replace("-", "")[10:], None, None, good,
         " 123456789 ", "S1", "P1", None, 0.0),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["orders_table"])
    got = {r.level_0: r for r in star.clean_orders(df).collect()}
    assert sorted(got) == [0, 1, 5]
    assert str(got[0].product_quantity) == "1.50" and got[1].product_quantity is None
    assert got[5].date_uuid == good and got[5].card_number == "123456789"
    assert C.ORDERS.project(df).columns == [f.name for f in C.ORDERS.fields]


def test_orders_projection_adds_absent_optional_fields(spark):
    df = spark.createDataFrame([("a", "b", "123456789")], "date_uuid string, user_uuid string, card_number string")
    out = C.ORDERS.project(df)
    assert out.columns == ["level_0", "index", "date_uuid", "user_uuid", "card_number",
                           "store_code", "product_code", "product_quantity"]
    assert out.first()["level_0"] is None


def test_date_times_strict_mode(spark):
    rows = [
        ("0", "08:05:09", "2", "2020", "29", "Morning", GOOD_UUID),
        ("1", "08:05:09", "02", "2021", "30", "Morning", GOOD_UUID),
        ("2", "25:73:08", "2", "2021", "3", "Evening", GOOD_UUID),
        ("3", "08:05:09", "20", "2021", "3", "Friday", GOOD_UUID),
        ("4", "08:05:09", "7", "2021", "3", "midday", GOOD_UUID),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["date_details"])
    assert star.clean_date_times(df).count() == 3
    strict = star.clean_date_times(df, strict=True).collect()
    assert [(r.year, r.month, r.day) for r in strict] == [(2020, 2, 29)]


def _store_body(**overrides):
    import json

    body = {
        "index": 1, "address": "1 Road", "longitude": "1.5", "lat": None, "locality": "Town",
        "store_code": "GB-1", "staff_numbers": "J78", "opening_date": "2010-06-12",
        "store_type": "Local", "latitude": "52.1", "country_code": "GB", "continent": "  Europe",
    }
    body.update(overrides)
    return json.dumps({k: v for k, v in body.items() if v != "<absent>"})


def test_store_contracts_strict_and_lenient(spark):
    import datetime

    t = datetime.datetime(2023, 3, 1)
    rows = [
        (1, 1, 200, t, _store_body()),
        (0, 1, 200, t, _store_body(index=0, address="N/A", longitude="N/A", latitude="N/A",
                                   locality="N/A", store_code="WEB-1", store_type="Web Portal")),
        (2, 1, 500, t, '{"message": "error"}'),
        (2, 2, 200, t, _store_body(index=2, store_code="GB-2", lat="<absent>")),
        (3, 1, 200, t, _store_body(index=3, store_code="GB-3", latitude=None, lat="51.5")),
        (4, 1, 200, t, _store_body(index=4, store_code="GB-4", staff_numbers="abc")),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["store_responses"])
    strict = {r["index"]: r for r in star.clean_stores(df).collect()}
    assert sorted(strict) == [1]
    assert strict[1].staff_numbers == 78 and strict[1].continent == "Europe"
    lenient = {r["index"]: r for r in star.clean_stores(df, lenient=True).collect()}
    assert sorted(lenient) == [0, 1, 3]
    assert lenient[0].address is None and lenient[0].latitude is None
    assert lenient[3].latitude == 51.5 and lenient[3].lat is None


def test_odd_tables_balance_and_partitioning(spark, data_root):
    odd = f"{data_root}/odd"
    counts = {r.dataset: r for r in catalog.reconcile_counts(spark, odd).collect()}
    assert set(counts) == {"users", "cards", "stores", "products", "date_times", "orders"}
    assert all(r.balanced for r in counts.values())
    users = catalog.clean_users(spark, odd)
    again = users.repartition(7)
    assert sorted(map(tuple, users.collect())) == sorted(map(tuple, again.collect()))
    sides = validate_split(C.USERS, spark.read.parquet(f"{odd}/legacy_users.parquet"), key="index")
    assert sides.count() == spark.read.parquet(f"{odd}/legacy_users.parquet").count()


def test_cleaning_plans_have_no_python_and_no_shuffle(spark, sf001):
    for name in ["clean_users", "clean_cards", "clean_products", "clean_orders", "clean_date_times"]:
        plan = getattr(catalog, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "Exchange" not in plan, name


def test_rules_never_throw_on_arbitrary_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
    def check(values):
        rows = [(i, *([v] * 11)) for i, v in enumerate(values)]
        raw = _users(spark, rows)
        valid, rejected, _ = split(C.USERS, raw)
        assert valid.count() + rejected.count() == len(values)

    check()


def test_custom_contract_with_cross_field_rule(spark):
    from tillstar.operators.validate import Contract, Field, Outcome

    def sku(row):
        v = F.upper(F.trim(row["sku"]))
        return Outcome(v, F.coalesce(v.rlike("^[A-Z]{3}-[0-9]+$"), F.lit(False)))

    def price(row):
        # Reads another field of the row: bulk items must cost at least 10.
        p = row["price"].cast("double")
        bulk = F.upper(F.trim(row["sku"])).startswith("BLK")
        return Outcome(p, p.isNotNull() & (~bulk | (p >= 10)))

    contract = Contract("skus", (Field("sku", "string", sku, "bad sku"), Field("price", "double", price, "bad price")))
    df = spark.createDataFrame(
        [(" abc-1 ", "2.5"), ("BLK-2", "5"), ("BLK-3", "12"), ("x", "1"), ("ABC-4", None)], "sku string, price string"
    )
    valid, rejected, errors = split(contract, df)
    assert sorted(tuple(r) for r in valid.collect()) == [("ABC-1", 2.5), ("BLK-3", 12.0)]
    assert rejected.count() == 3
    got = sorted(((r.field, r.input) for r in errors.collect()), key=lambda t: (t[0], t[1] or ""))
    assert got == [("price", None), ("price", "5"), ("sku", "x")]
