"""Sources and sinks: round trips, retries and failure handling."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tillstar.sources import sinks
from tillstar.sources.database import read_table
from tillstar.sources.delimited import read_csv, write_csv
from tillstar.sources.extracts import RAW_SCHEMAS
from tillstar.sources.json_document import (
    DownloadError, fetch_document, read_column_document, read_records,
)
from tillstar.sources.pages import align_pages, decode_documents, union_page_tables
from tillstar.sources.rest import count_records, fetch_records, parse_store_records, replay_responses


def test_csv_round_trip_keeps_text_and_maps_missing_tokens(spark, scratch):
    schema = RAW_SCHEMAS["products_csv"]
    # Made-up product rows with quoting, padding, line breaks and missing tokens.
    rows = [
        (0, ' Padded, "quoted"\nname ', "£1.00", "5g", "cat", "123", "2020-01-01", "u", "Removed", "P-0"),
        (1, "NULL", "", "N/A", "nan", "None", "NA", "n/a", "null", "NaN"),
        (2, None, "£2", "1kg", "\tcat\t", "007", "2020-01-02", "u", "Still_avaliable", "P-2"),
    ]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/p", header_names=["Unnamed: 0"] + df.columns[1:])
    back = {r["unnamed_0"]: r for r in read_csv(spark, f"{scratch}/p", schema, multi_line=True).collect()}
    assert back[0]["product_name"] == ' Padded, "quoted"\nname '
    assert all(back[1][c] is None for c in df.columns[1:])
    assert back[2]["category"] == "\tcat\t" and back[2]["product_name"] is None


def test_column_document_and_records(spark, scratch):
    doc = {"timestamp": {"0": "08:00:00", "1": "09:00:00"}, "month": {"0": "1", "1": 2}, "day": {"0": "3"}}
    path = f"{scratch}/doc.json"
    with open(path, "w") as fh:
        json.dump(doc, fh)
    rows = {r.label: r for r in read_column_document(spark, path, ["timestamp", "month", "day"]).collect()}
    assert rows["1"].month == "2" and rows["1"].day is None and rows["0"].day == "3"
    df = spark.createDataFrame([("a", "x", "1"), ("b", None, "2")], "label string, t string, m string")
    recs = f"{scratch}/recs"
    df.write.json(recs)
    assert read_records(spark, recs, df.schema).count() == 2


def test_failed_download_raises():
    with pytest.raises(DownloadError):
        fetch_document("http://x/doc.json", lambda url: (503, b"busy"))

    def broken(url):
        raise OSError("connection reset")

    with pytest.raises(DownloadError):
        fetch_document("http://x/doc.json", broken)
    assert fetch_document("http://x/doc.json", lambda url: (200, b"{}")) == b"{}"


def test_page_tables_align_by_header_name(spark, scratch):
    def decoder(content: bytes):
        # Made-up two-page document in a plain-text form: page|col=val;col=val
        for line in content.decode().splitlines():
            page, cells = line.split("|")
            pairs = [c.split("=") for c in cells.split(";")]
            yield int(page), [p[0] for p in pairs], [[p[1] for p in pairs]]

    (open(f"{scratch}/a.txt", "w")).write("1|card_number=1;expiry_date=01/30\n2|expiry_date=02/30;card_number=2\n")
    cells = decode_documents(spark, f"{scratch}/*.txt", decoder)
    got = sorted(tuple(r) for r in align_pages(cells, ["card_number", "expiry_date", "card_provider"]).collect())
    assert got == [(1, "1", "01/30", None), (2, "2", "02/30", None)]
    df = spark.createDataFrame([(1, "9", "x")], "page long, card_number string, extra string")
    assert union_page_tables(df, ["card_number", "expiry_date"]).columns == ["page", "card_number", "expiry_date"]


def test_replay_stops_at_first_success_and_keeps_failures(spark):
    t = datetime.datetime(2023, 1, 1)
    rows = [
        (0, 1, 200, t, '{"index": 0}'),
        (1, 1, 500, t, "err"), (1, 2, 200, t, '{"index": 1}'), (1, 2, 200, t, '{"index": 1}'),
        (2, 1, 429, t, "err"), (2, 2, 502, t, "err"), (2, 3, 503, t, "err"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["store_responses"])
    got = {r.store_number: r for r in replay_responses(df).collect()}
    assert (got[0].attempts, got[0].ok) == (1, True)
    assert (got[1].attempts, got[1].ok, got[1].body) == (2, True, '{"index": 1}')
    assert (got[2].attempts, got[2].ok, got[2].body) == (3, False, None)
    parsed = parse_store_records(replay_responses(df)).where("ok").collect()
    assert sorted(r["index"] for r in parsed) == ["0", "1"]


def test_live_fetch_retries_and_skips_failing_ids(spark):
    def transport(store):
        # Made-up endpoint: store 1 always fails, store 2 raises, others answer.
        if store == 1:
            return 500, "error"
        if store == 2:
            raise ConnectionError("reset")
        return 200, json.dumps({"index": store})

    assert count_records(lambda: {"number_stores": 4}) == 4
    assert count_records(lambda: {}) == 0
    got = {r.store_number: r for r in fetch_records(spark, 4, transport, delay=0.0, partitions=2).collect()}
    assert [got[i].ok for i in range(4)] == [True, False, False, True]
    assert got[1].attempts == 3 and got[0].attempts == 1


def test_stored_table_read_and_overwrite(spark, scratch, sf0001):
    df = read_table(spark, f"{sf0001}/orders_table.parquet", schema=RAW_SCHEMAS["orders_table"])
    assert df.count() == spark.read.parquet(f"{sf0001}/orders_table.parquet").count()
    small = spark.createDataFrame([(1, 2), (3, 4)], "col1 long, col2 long")
    sinks.overwrite_table(small, f"{scratch}/t")
    sinks.overwrite_table(small, f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t")
    assert back.columns == ["col1", "col2"] and back.count() == 2


def test_overwrite_retries_then_raises(spark, scratch):
    class Flaky:
        def __init__(self):
            self.calls = 0

        @property
        def write(self):
            self.calls += 1
            raise OSError("store unavailable")

    flaky = Flaky()
    with pytest.raises(OSError):
        sinks.overwrite_table(flaky, f"{scratch}/x", retries=3, delay=0.0)
    assert flaky.calls == 3


def test_quarantine_replaces_earlier_rejects(spark, scratch):
    rejected = spark.createDataFrame([(1, "a", ["x"])], "index long, v string, keys array<string>")
    sinks.write_quarantine(rejected, f"{scratch}/q")
    assert spark.read.option("header", True).csv(f"{scratch}/q").count() == 1
    sinks.write_quarantine(rejected.limit(0), f"{scratch}/q")
    assert spark.read.schema("index long, v string, keys string").option("header", True).csv(f"{scratch}/q").count() == 0


def test_quarantine_sink_returns_the_raw_rejects_exactly(spark, data_root):
    from collections import Counter

    from tillstar.operators import contracts as C
    from tillstar.plans import catalog

    folder = f"{data_root}/odd"
    back = catalog.quarantine_sink(spark, folder).collect()
    users = catalog._x(spark, folder).users()
    rejected = C.USERS.rejected_rows(C.USERS.annotate(users), users.columns).collect()
    assert Counter(map(tuple, back)) == Counter(map(tuple, rejected))
    assert any(v == "" for row in back for v in row)


def test_store_fetch_failures_against_brute_force(spark, data_root):
    import pandas as pd

    from tillstar.plans import catalog

    for scale in ("sf0.01", "sf0.1", "odd"):
        folder = f"{data_root}/{scale}"
        log = pd.read_parquet(f"{folder}/store_responses.parquet")
        expected = set()
        for store, rows in log.groupby("store_number"):
            tried = rows[(rows.attempt >= 1) & (rows.attempt <= 3)]
            if not (tried.status == 200).any():
                expected.add((int(store), 3))
        got = {(r.store_number, r.attempts) for r in catalog.store_fetch_failures(spark, folder).collect()}
        assert got == expected
