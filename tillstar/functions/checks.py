"""Single-field checks that return a non-null boolean column.

A null comparison would make a row fail both ``filter(p)`` and
``filter(~p)``; every check here is wrapped so that null means ``False``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import strip

EXPIRY_TEXT = r"^(0[1-9]|1[0-2])/[0-9]{2}$"
EAN_TEXT = r"^[0-9]+$"

# Closed value lists of the contracts, spelled as the source data spells them
# ('Still_avaliable' is the source's own spelling).
TIME_PERIODS = ("Morning", "Midday", "Evening", "Late_Hours")
REMOVED_STATES = ("Still_avaliable", "Removed")


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def expiry_ok(c: Column) -> Column:
    """Card expiry text ``MM/YY`` with a month 01-12; expired dates pass."""
    return _ok(strip(c).rlike(EXPIRY_TEXT))


def ean_ok(c: Column) -> Column:
    """One or more ASCII digits; no length or checksum test."""
    return _ok(strip(c).rlike(EAN_TEXT))


def card_length_ok(c: Column, lo: int = 9, hi: int = 21) -> Column:
    """Untrimmed card number text of ``lo`` to ``hi`` characters."""
    return _ok(F.length(c.cast("string")).between(lo, hi))
