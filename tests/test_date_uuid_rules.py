"""Cases for free-text dates, clock times, calendar days and UUIDs."""

from __future__ import annotations

import datetime as dt

from column_cases import apply
from pyspark.sql import functions as F

from tillstar.functions import dates, uuids


def test_parse_date_forms(spark):
    values = [
        "1990/01/01", "01 January 2023", "2020-1-5", "20200105", "July 4 1999", "1983 July 30",
        "Jul 6, 1953", "june 2001 7", "3/26/2014", "26/3/2014", "2020-02-30", "2020", "12/31/99",
        "NULL", None, "2001-02-03 10:11:12", " 2001-02-03\t", "31 Sept 2001",
    ]
    d = dt.date
    assert apply(spark, dates.parse_date, values) == [
        d(1990, 1, 1), d(2023, 1, 1), d(2020, 1, 5), d(2020, 1, 5), d(1999, 7, 4), d(1983, 7, 30),
        d(1953, 7, 6), d(2001, 6, 7), d(2014, 3, 26), d(2014, 3, 26), None, None, None,
        None, None, d(2001, 2, 3), d(2001, 2, 3), None,
    ]


def test_month_day_order_prefers_month_first(spark):
    assert apply(spark, dates.parse_date, ["4/5/2010", "13/5/2010"]) == [dt.date(2010, 4, 5), dt.date(2010, 5, 13)]


def test_clock_time(spark):
    values = ["08:05:09", "8:5:9", "25:73:08", "12:00", None, "23:59:61", "23:59:62", " 01:02:03 "]
    assert apply(spark, dates.clock_time_ok, values) == [True, True, False, False, False, True, False, True]


def test_calendar_day(spark):
    df = spark.createDataFrame(
        [("2020", "2", "29"), ("2019", "2", "29"), ("2021", "4", "31"), ("1900", "2", "29"),
         ("2000", "02", "29"), ("x", "1", "1"), (None, "1", "1"), ("2021", "13", "1")],
        "y string, m string, d string",
    )
    rows = df.select(dates.calendar_day_text_ok(F.col("y"), F.col("m"), F.col("d")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, False, False, True, False, False, False]


UPPER = "3770DDE0-6AB7-43EF-86B1-AA67538D0309"
LOWER = UPPER.lower()


def test_uuid_spellings(spark):
    values = [
        UPPER, LOWER.replace("-", ""), "{" + LOWER + "}", "urn:uuid:" + LOWER, LOWER[:-1] + "g",
        LOWER[:8] + LOWER[9:13] + "-" + LOWER[13:], None, "  " + LOWER + "\n", "{" + LOWER,
    ]
    got = apply(spark, uuids.normalize_uuid, values)
    assert got == [LOWER, LOWER, LOWER, LOWER, None, None, None, LOWER, None]
    loose = apply(spark, lambda c: uuids.normalize_uuid(c, loose_hyphens=True), values)
    assert loose[5] == LOWER


def test_uuid_normal_form_is_stable(spark):
    once = apply(spark, uuids.normalize_uuid, [UPPER])
    assert apply(spark, uuids.normalize_uuid, once) == once
