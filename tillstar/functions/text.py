"""Text rules as native column expressions.

Every function takes and returns a ``Column`` so the rules run inside
whole-stage code generation, one vectorised pass per partition, with no
Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace`` treats as white space: ASCII
# controls \t \n \v \f \r and the separators \x1c-\x1f, space, NEL (\x85),
# no-break space (\xa0), ogham space mark, the en quad to hair space range
# ( - ), line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)

# Regex class with the same members: Unicode white space plus 0x1C-0x1F.
WHITESPACE_PATTERN = "(?U)[\\s\\x{1C}-\\x{1F}]"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``trim`` only removes spaces, so tabs, newlines and no-break spaces
    would survive it; ``btrim`` with the full set removes them all without
    a regular expression.
    """
    return F.btrim(c, F.lit(WHITESPACE))


def non_empty(c: Column) -> Column:
    """True when the value is present and at least one character long."""
    return F.coalesce(F.length(c) >= 1, F.lit(False))


def one_of(c: Column, values: list[str] | tuple[str, ...]) -> Column:
    """Case-sensitive membership in a closed list; null fails."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def clean_phone(c: Column) -> Column:
    """Rewrite a phone number with five ordered text rules.

    1. drop one leading international prefix: ``+`` with 2-3 digits and
       ``(0)``, or ``001`` with an optional dash or space;
    2. drop a leading ``(0)`` or ``(00)``, then every other ``(``;
    3. drop every ``)``;
    4. drop 2-3 leading digits, greedily;
    5. turn ``-`` and ``.`` into ``", "`` and ``x`` into ``" ext "``, then strip.

    Rule 4 deliberately removes real digits (an area code after rule 1, or
    the start of a local number), so the rewrite loses data by design. It
    never rejects a string; null stays null.
    """
    v = strip(c)
    v = F.regexp_replace(v, r"^\+[0-9]{2,3}\(0\)|^001[- ]?", "")
    v = F.regexp_replace(v, r"^\(0\)|^\(00\)|\(", "")
    v = F.replace(v, F.lit(")"), F.lit(""))
    v = F.regexp_replace(v, r"^[0-9]{2,3}", "")
    v = F.replace(v, F.lit("-"), F.lit(", "))
    v = F.replace(v, F.lit("."), F.lit(", "))
    v = F.replace(v, F.lit("x"), F.lit(" ext "))
    return strip(v)


# Domain: dot-separated labels of letters (any script), ASCII digits and
# hyphens, with at least one dot. Possessive quantifiers: no backtracking.
_DOMAIN = "^[\\p{L}0-9-]++(?:\\.[\\p{L}0-9-]++)++$"


def repair_email(c: Column) -> Column:
    """Stripped address with each non-overlapping ``@@`` turned into ``@``."""
    return F.replace(strip(c), F.lit("@@"), F.lit("@"))


def email_ok(repaired: Column) -> Column:
    """Syntax check on an address after :func:`repair_email`.

    Exactly one ``@``; a non-empty local part without white space (so no
    display name); a domain as in ``_DOMAIN``. Checked piecewise: one
    pattern over the whole address with a negated white-space class
    backtracks and costs several times more per row.
    """
    local = F.substring_index(repaired, "@", 1)
    domain = F.substring_index(repaired, "@", -1)
    one_at = (F.length(repaired) - F.length(F.replace(repaired, F.lit("@"), F.lit("")))) == 1
    ok = one_at & (F.length(local) > 0) & ~local.rlike(WHITESPACE_PATTERN) & domain.rlike(_DOMAIN)
    return F.coalesce(ok, F.lit(False))


def normal_email(repaired: Column) -> Column:
    """The repaired address with its domain lower-cased; null when invalid."""
    local = F.substring_index(repaired, "@", 1)
    domain = F.substring_index(repaired, "@", -1)
    # Null unless valid; the check and the value share their parts (see uuids).
    return F.concat(local, F.lit("@"), F.lower(domain), F.when(email_ok(repaired), F.lit("")))


def repair_country_code(code: Column, country: Column) -> Column:
    """Stripped code, with the raw ``GGB`` of United Kingdom rows made ``GB``."""
    return F.when((code == "GGB") & (strip(country) == "United Kingdom"), F.lit("GB")).otherwise(
        strip(code)
    )


def length_is(c: Column, n: int) -> Column:
    """True when the value has exactly ``n`` characters; null fails."""
    return F.coalesce(F.length(c) == n, F.lit(False))


def digits_only(c: Column) -> Column:
    """Keep only the ASCII digits of the text, in order; null stays null."""
    return F.regexp_replace(c, "[^0-9]", "")


def sentinel_to_null(c: Column, tokens: tuple[str, ...] = ("N/A",)) -> Column:
    """Stripped text, or null when it equals one of ``tokens`` exactly."""
    v = strip(c)
    return F.when(~v.isin(list(tokens)), v)


# Cell values that the CSV source reads as missing.
MISSING_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "NaN", "nan", "None")


def missing_to_null(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The cell unchanged, or null when it equals a missing-value token exactly."""
    return F.when(~c.isin(list(tokens)), c)
