"""Date and time rules as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.numbers import read_integer
from tillstar.functions.text import strip

# Accepted free-text date forms, tried in this order; the first one that
# yields a real calendar date wins. Each form is guarded by a pattern so a
# row only pays for the parses whose shape it has, and so lenient parsing
# (five-digit years, stray text) can never slip through.
_NAME = "[A-Za-z]+"
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (rf"^[0-9]{{1,2}} {_NAME} [0-9]{{4}}$", "d MMMM yyyy"),
    (rf"^{_NAME} [0-9]{{1,2}} [0-9]{{4}}$", "MMMM d yyyy"),
    (rf"^[0-9]{{4}} {_NAME} [0-9]{{1,2}}$", "yyyy MMMM d"),
    (rf"^{_NAME} [0-9]{{4}} [0-9]{{1,2}}$", "MMMM yyyy d"),
    (rf"^[0-9]{{1,2}} {_NAME} [0-9]{{4}}$", "d MMM yyyy"),
    (rf"^{_NAME} [0-9]{{1,2}} [0-9]{{4}}$", "MMM d yyyy"),
    (rf"^[0-9]{{4}} {_NAME} [0-9]{{1,2}}$", "yyyy MMM d"),
    (rf"^{_NAME} [0-9]{{4}} [0-9]{{1,2}}$", "MMM yyyy d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
)

# A time of day at the end of a date text ('2020-01-05 13:45', '... 13:45:07.5'),
# with any white space after it.
_TRAILING_TIME = r"(?U)[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?[\s\x{1C}-\x{1F}]*$"


def parse_date(c: Column, forms: tuple[tuple[str, str], ...] = DATE_FORMS) -> Column:
    """Free-text date to a calendar date, or null.

    The text is stripped, commas and a trailing time of day are removed,
    then the forms are tried in order. Month names are English in any case.
    Partial dates, two-digit years and impossible days give null.
    """
    no_commas = F.replace(c, F.lit(","), F.lit(""))
    untimed = F.when(F.instr(no_commas, ":") > 0, F.regexp_replace(no_commas, _TRAILING_TIME, "")).otherwise(
        no_commas
    )
    t = strip(untimed)
    parsed = [F.when(t.rlike(pattern), F.try_to_date(t, fmt)) for pattern, fmt in forms]
    return F.coalesce(*parsed)


_CLOCK = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def clock_time_ok(c: Column) -> Column:
    """True for ``H:M:S`` text with hours 0-23, minutes 0-59, seconds 0-61."""
    t = strip(c)
    h = F.regexp_extract(t, _CLOCK, 1).try_cast("int")
    m = F.regexp_extract(t, _CLOCK, 2).try_cast("int")
    s = F.regexp_extract(t, _CLOCK, 3).try_cast("int")
    ok = t.rlike(_CLOCK) & (h <= 23) & (m <= 59) & (s <= 61)
    return F.coalesce(ok, F.lit(False))


def clock_seconds(c: Column) -> Column:
    """Seconds since midnight of a valid clock time; null otherwise."""
    t = strip(c)
    h = F.regexp_extract(t, _CLOCK, 1).try_cast("long")
    m = F.regexp_extract(t, _CLOCK, 2).try_cast("long")
    s = F.regexp_extract(t, _CLOCK, 3).try_cast("long")
    return F.when(clock_time_ok(c), h * 3600 + m * 60 + s)


def calendar_day_ok(year: Column, month: Column, day: Column) -> Column:
    """True when integer year, month and day name a real Gregorian date."""
    in_bounds = (month >= 1) & (month <= 12) & (day >= 1) & (year >= 1) & (year <= 9999)
    month_start = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    ok = F.when(in_bounds, day <= F.dayofmonth(F.last_day(month_start)))
    return F.coalesce(ok, F.lit(False))


def calendar_day_text_ok(year: Column, month: Column, day: Column) -> Column:
    """:func:`calendar_day_ok` on integer texts; any unreadable part fails."""
    return calendar_day_ok(read_integer(year), read_integer(month), read_integer(day))


def sale_time(year: Column, month: Column, day: Column, time: Column) -> Column:
    """Zone-free time from whole numbers and a clock time; null if either isn't real. Seconds 60 and 61 run into the next minute."""
    date = F.make_date(year.cast("int"), month.cast("int"), day.cast("int")).cast("timestamp_ntz")
    return F.when(calendar_day_ok(year, month, day), date + F.make_dt_interval(secs=clock_seconds(time).cast("decimal(18,6)")))
