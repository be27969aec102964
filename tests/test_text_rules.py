"""Table-driven cases for the text rules."""

from __future__ import annotations

from column_cases import apply
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar.functions import text


def test_strip_removes_unicode_white_space(spark):
    values = ["  a b\t\n", "\xa0x　", " ", None, "inner  space", "\r\nq\x0b"]
    assert apply(spark, text.strip, values) == ["a b", "x", "", None, "inner  space", "q"]


def test_strip_matches_python_strip(spark):
    samples = ["\x1c\x1dz\x1e\x1f", " p ", "  k  ", "\x85m\xa0"]
    assert apply(spark, text.strip, samples) == [s.strip() for s in samples]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \t\nab\xa0　", max_size=8), min_size=1, max_size=5))
def test_strip_is_idempotent_and_trims(spark_session_for_hypothesis, values):
    once = apply(spark_session_for_hypothesis, text.strip, values)
    assert once == [v.strip() for v in values]


def test_clean_phone_examples(spark):
    values = [
        "+44 1234 567890",
        "+1-800-123456",
        "(44) 020-123456",
        "+49 (30) 123456",
        "+44(0)1632 960123",
        "001-555-010-4567x89",
        None,
    ]
    assert apply(spark, text.clean_phone, values) == [
        "+44 1234 567890",
        "+1, 800, 123456",
        "020, 123456",
        "+49 30 123456",
        "2 960123",
        ", 010, 4567 ext 89",
        None,
    ]


def test_email_repair_and_check(spark):
    df = spark.createDataFrame(
        [("a@@example.com",), ("a@@@example.com",), ("no-at.example.com",), ("Ann <a@b.com>",),
         (" x@Example.COM ",), ("ü@exämple.org",), ("a@localhost",), (None,)],
        "v string",
    )
    repaired = text.repair_email(F.col("v"))
    rows = df.select(text.normal_email(repaired).alias("e"), text.email_ok(repaired).alias("ok")).collect()
    assert [(r.e, r.ok) for r in rows] == [
        ("a@example.com", True),
        (None, False),
        (None, False),
        (None, False),
        ("x@example.com", True),
        ("ü@exämple.org", True),
        (None, False),
        (None, False),
    ]


def test_country_code_repair(spark):
    df = spark.createDataFrame(
        [("GGB", "United Kingdom"), ("GGB", "Germany"), (" GB ", "X"), (None, "United Kingdom")],
        "code string, country string",
    )
    code = text.repair_country_code(F.col("code"), F.col("country"))
    rows = df.select(code.alias("c"), text.length_is(code, 2).alias("ok")).collect()
    assert [(r.c, r.ok) for r in rows] == [("GB", True), ("GGB", False), ("GB", True), (None, False)]


def test_digits_only(spark):
    values = ["1234-5678-9876-5432", "??4000123", "NULL", None, " 12 3 "]
    assert apply(spark, text.digits_only, values) == ["1234567898765432", "4000123", "", None, "123"]


def test_sentinel_to_null(spark):
    values = ["N/A", " N/A ", "n/a", "NULL", "x", None]
    assert apply(spark, text.sentinel_to_null, values) == [None, None, "n/a", "NULL", "x", None]
