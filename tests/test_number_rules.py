"""Table-driven cases for the numeric rules."""

from __future__ import annotations

import math

from column_cases import apply
from pyspark.sql import functions as F

from tillstar.functions import numbers


def test_parse_price(spark):
    values = ["£9.99", "9.99", "£-1", "$5", "£1,299.00", "nan", "inf", "1e3", None, " £2.50 ", "£"]
    assert apply(spark, numbers.parse_price, values) == [9.99, 9.99, -1.0, None, None, None, None, None, None, 2.5, None]


def test_weight_to_grams(spark):
    values = ["500ml", "0.5KG", "16oz", "77g .", "12 x 100g", "500mg", "2lb", "kg", "1.5kg .", None, "1kg"]
    got = apply(spark, numbers.weight_to_grams, values)
    expected = [500.0, 500.0, 16 * 28.3495, 77.0, 12100.0, 500.0, None, None, None, None, 1000.0]
    assert got == expected


def test_weight_to_grams_multipack(spark):
    values = ["12 x 100g", "3 x 0.5kg", "2x10oz", "77g .", "500ml"]
    got = apply(spark, lambda c: numbers.weight_to_grams(c, multipack=True), values)
    assert got == [1200.0, 1500.0, 2 * 10 * 28.3495, 77.0, 500.0]


def test_staff_count(spark):
    values = ["J78", "3n9", "-5", "10.0", "abc", None, " 42 "]
    assert apply(spark, numbers.staff_count, values) == [78, 39, 5, 100, None, None, 42]


def test_weight_class_grams_and_kilograms(spark):
    values = [1.99, 2.0, 39.9, 40.0, 139.0, 140.0, None, 1000.0, float("nan")]
    assert apply(spark, numbers.weight_class, values, "double") == [
        "Light", "Mid_Sized", "Mid_Sized", "Heavy", "Heavy", "Truck_Required", None, "Truck_Required", None
    ]
    kg = apply(spark, lambda c: numbers.weight_class(c, "kg"), [1999.0, 2000.0, 40000.0, 140000.0], "double")
    assert kg == ["Light", "Mid_Sized", "Heavy", "Truck_Required"]


def test_quantity_check(spark):
    values = [0.0, 1.5, -1.0, 1.505, None, float("nan"), 99999999.99, 1e8, 0.1 + 0.2]
    assert apply(spark, numbers.quantity_ok, values, "double") == [
        True, True, False, False, True, False, True, False, False
    ]


def test_read_integer_and_decimal(spark):
    assert apply(spark, numbers.read_integer, ["07", "+3", "7.0", "x", None, "99999999999999999999"]) == [
        7, 3, None, None, None, None
    ]
    got = apply(spark, numbers.read_decimal, ["-1.25", "3", "3.", "nan", "1e5", "1,5", " 2.5 "])
    assert got == [-1.25, 3.0, 3.0, None, None, None, 2.5]
    assert not any(isinstance(v, float) and math.isnan(v) for v in got if v is not None)


def _grams_by_hand(text, multipack):
    """Plain-Python statement of the gram conversion, for comparison."""
    import re

    if text is None or text in ("", "NULL", "null", "N/A", "n/a", "NA", "NaN", "nan", "None"):
        return None
    t = text.strip().lower()
    factor = None
    for unit, mult in (("ml", 1.0), ("kg", 1000.0), ("g", 1.0), ("oz", 28.3495)):
        if unit in t:
            factor = mult
            break
    if factor is None:
        return None
    if multipack:
        m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*(ml|kg|g|oz)", t)
        if m:
            return float(m.group(1)) * float(m.group(2)) * factor
    number = re.sub(r"[^0-9.]", "", t)
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", number):
        return None
    return float(number) * factor


def test_gram_queries_match_a_plain_python_statement(spark, data_root):
    import pandas as pd

    from tillstar.plans import catalog

    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        raw = pd.read_parquet(f"{folder}/products_csv.parquet")
        for multipack, query in ((False, catalog.weight_to_grams), (True, catalog.weight_to_grams_multipack)):
            got = {r.unnamed_0: r.weight for r in query(spark, folder).collect()}
            for key, text in zip(raw["unnamed_0"], raw["weight"]):
                expected = _grams_by_hand(text, multipack)
                assert got[int(key)] == expected, (text, multipack)
