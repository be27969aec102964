"""UUID validation and normal form as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import strip

_H = "[0-9a-fA-F]"
_PLAIN = f"{_H}{{32}}"


def _unwrapped(t: Column) -> Column:
    """Text without an ``urn:uuid:`` prefix or one pair of surrounding braces."""
    braced = t.startswith("{") & t.endswith("}") & (F.length(t) >= 2)
    return (
        F.when(F.lower(F.substr(t, F.lit(1), F.lit(9))) == "urn:uuid:", F.substr(t, F.lit(10)))
        .when(braced, F.substr(t, F.lit(2), F.length(t) - 2))
        .otherwise(t)
    )


def uuid_ok(c: Column, loose_hyphens: bool = False) -> Column:
    """True when the text is a UUID of any version in an accepted spelling.

    Accepted: 32 hex digits in any case, bare or hyphenated 8-4-4-4-12,
    optionally prefixed ``urn:uuid:`` or wrapped in one pair of braces.
    ``loose_hyphens=True`` also tolerates hyphens in any position.
    """
    inner = _unwrapped(strip(c))
    digits = F.replace(inner, F.lit("-"), F.lit(""))
    hex_ok = digits.rlike(f"^{_PLAIN}$")
    if loose_hyphens:
        ok = hex_ok
    else:
        grouped = (F.length(inner) == 36) & (
            F.concat(
                F.substr(inner, F.lit(9), F.lit(1)),
                F.substr(inner, F.lit(14), F.lit(1)),
                F.substr(inner, F.lit(19), F.lit(1)),
                F.substr(inner, F.lit(24), F.lit(1)),
            )
            == "----"
        )
        ok = hex_ok & ((F.length(inner) == 32) | grouped)
    return F.coalesce(ok, F.lit(False))


def normalize_uuid(c: Column, loose_hyphens: bool = False) -> Column:
    """Lower-case 8-4-4-4-12 form of an accepted UUID; null otherwise."""
    h = F.lower(F.replace(_unwrapped(strip(c)), F.lit("-"), F.lit("")))
    grouped = F.concat(
        F.substr(h, F.lit(1), F.lit(8)), F.lit("-"),
        F.substr(h, F.lit(9), F.lit(4)), F.lit("-"),
        F.substr(h, F.lit(13), F.lit(4)), F.lit("-"),
        F.substr(h, F.lit(17), F.lit(4)), F.lit("-"),
        F.substr(h, F.lit(21), F.lit(12)),
    )
    # concat is null when the check fails; value and check are both always
    # evaluated, so their shared parts (strip, unwrapping) are computed once.
    return F.concat(grouped, F.when(uuid_ok(c, loose_hyphens), F.lit("")))
