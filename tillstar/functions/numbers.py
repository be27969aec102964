"""Numeric parsing rules as native column expressions.

Raw values are text. ANSI casts throw on bad input and ``try_cast`` accepts
forms such as ``12D``, so every reading is guarded by an anchored pattern
before the cast; a value that fails its pattern becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import strip

# Whole number with an optional sign: '07' is 7, '7.0' is not an integer.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal number: optional sign, digits, optional fraction. No
# exponent, 'nan', 'inf' or grouping commas.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Digits-and-dots remainder of a weight, as Python's float() accepts it.
BARE_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Price after the pound sign: optional minus, digits, optional fraction.
PRICE_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# The same with a comma before every group of three digits in the whole part.
GROUPED_PRICE = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"


def read_integer(c: Column) -> Column:
    """Stripped integer text as a long; null when not an integer or out of range."""
    v = strip(c)
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast("long"))


def read_decimal(c: Column) -> Column:
    """Stripped plain decimal text as a double; null otherwise."""
    v = strip(c)
    return F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double"))


def parse_price(c: Column, grouped: bool = False) -> Column:
    """Price text with one optional leading pound sign, as a double.

    Negative prices pass; other currency signs, grouping commas, exponents
    and words give null. With ``grouped``, commas between thousands pass.
    """
    v = F.regexp_replace(strip(c), "^£", "")
    if grouped:
        v = F.when(v.rlike(GROUPED_PRICE), F.replace(v, F.lit(","), F.lit(""))).otherwise(v)
    return F.when(v.rlike(PRICE_TEXT), v.try_cast("double"))


def staff_count(c: Column) -> Column:
    """The ASCII digits of the stripped text joined into an integer.

    ``J78`` is 78, ``3n9`` is 39, ``-5`` is 5 and ``10.0`` is 100; text with
    no digit gives null.
    """
    digits = F.regexp_replace(strip(c), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("long"))


# Unit tests in order: the first substring found decides the factor to grams.
WEIGHT_UNITS = (("ml", 1.0), ("kg", 1000.0), ("g", 1.0), ("oz", 28.3495))


def _weight_factor(t: Column) -> Column:
    factor = None
    for unit, mult in WEIGHT_UNITS:
        cond = t.contains(unit)
        factor = F.when(cond, F.lit(mult)) if factor is None else factor.when(cond, F.lit(mult))
    return factor


def weight_to_grams(c: Column, multipack: bool = False) -> Column:
    """Weight text in grams, by substring unit tests in a fixed order.

    The text is stripped and lower-cased; ``ml`` counts 1, ``kg`` 1000, ``g``
    1 and ``oz`` 28.3495 grams. The number is every digit and dot of the
    text joined, so ``12 x 100g`` reads as 12100 and ``500mg`` as 500. No
    unit or an unreadable number gives null.

    With ``multipack=True`` a text of the form ``N x M<unit>`` gives
    ``N * M * factor`` instead (``12 x 100g`` is 1200).
    """
    t = F.lower(strip(c))
    factor = _weight_factor(t)
    number = F.regexp_replace(t, "[^0-9.]", "")
    single = F.when(number.rlike(BARE_DECIMAL), number.try_cast("double") * factor)
    if not multipack:
        return single
    pack = r"^([0-9]+(?:\.[0-9]+)?)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*(ml|kg|g|oz)$"
    count = F.regexp_extract(t, pack, 1).try_cast("double")
    each = F.regexp_extract(t, pack, 2).try_cast("double")
    return F.when(t.rlike(pack), count * each * factor).otherwise(single)


# Upper bounds of the weight classes, read in the unit of the weight column.
WEIGHT_CLASSES = (("Light", 2.0), ("Mid_Sized", 40.0), ("Heavy", 140.0))


def weight_class(grams: Column, limits_in: str = "g") -> Column:
    """Label a gram weight Light, Mid_Sized, Heavy or Truck_Required.

    By default the limits 2, 40 and 140 apply to the gram value itself, so
    a 1 kg product is ``Truck_Required``. ``limits_in="kg"`` reads them as
    kilograms (2000, 40000 and 140000 grams). Null and NaN give null.
    """
    scale = {"g": 1.0, "kg": 1000.0}[limits_in]
    label = None
    for name, upper in WEIGHT_CLASSES:
        cond = grams < F.lit(upper * scale)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return F.when(grams.isNotNull() & ~F.isnan(grams), label.otherwise(F.lit("Truck_Required")))


def quantity_ok(q: Column) -> Column:
    """Null, or a finite non-negative amount with at most two decimals below 10^8."""
    finite = ~F.isnan(q) & (q != F.lit(float("inf")))
    exact = q == F.round(q, 2)
    return F.coalesce(
        q.isNull() | (finite & (q >= 0) & (q < F.lit(1e8)) & exact), F.lit(False)
    )


def in_range(v: Column, lo: int, hi: int) -> Column:
    """True when the value is present and within ``[lo, hi]``."""
    return F.coalesce(v.between(lo, hi), F.lit(False))
