"""The six row contracts of the retail star: users, cards, stores, products,
sale times and orders.

Text fields are stripped of leading and trailing white space before any
check. Every field is required unless marked optional; a required field
that is null fails. Rules only look at the row itself, so validation is a
map-only step that never shuffles.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions import checks, dates, numbers, text, uuids
from tillstar.operators.validate import Contract, Field, Outcome, RawRow
from tillstar.sources.rest import is_text


def _present(v: Column) -> Column:
    return v.isNotNull()


def _stripped(name: str, *, required: bool = True, non_empty: bool = False) -> Field:
    def rule(r: RawRow) -> Outcome:
        v = text.strip(r[name])
        if non_empty:
            return Outcome(v, text.non_empty(v))
        return Outcome(v, _present(v) if required else F.lit(True))

    what = "must be non-empty text" if non_empty else "is required"
    return Field(name, "string", rule, f"{name} {what}", optional=not required)


def _date(name: str) -> Field:
    def rule(r: RawRow) -> Outcome:
        v = dates.parse_date(r[name])
        return Outcome(v, _present(v))

    return Field(name, "date", rule, f"{name} is not a recognised calendar date")


def _uuid(name: str, loose_hyphens: bool = False) -> Field:
    def rule(r: RawRow) -> Outcome:
        return Outcome(
            uuids.normalize_uuid(r[name], loose_hyphens), uuids.uuid_ok(r[name], loose_hyphens)
        )

    return Field(name, "string", rule, f"{name} is not a valid UUID")


def _row_index(name: str, *, optional: bool = False, minimum: int | None = None) -> Field:
    def rule(r: RawRow) -> Outcome:
        v = r[name].cast("long")
        if optional:
            ok = F.lit(True) if minimum is None else v.isNull() | (v >= minimum)
        else:
            ok = _present(v) if minimum is None else numbers.in_range(v, minimum, 2**62)
        return Outcome(v, ok)

    msg = f"{name} must be an integer" + (f" >= {minimum}" if minimum is not None else "")
    return Field(name, "long", rule, msg, raw_type="long", optional=optional)


# -- users --------------------------------------------------------------------


def _email(r: RawRow) -> Outcome:
    repaired = text.repair_email(r["email_address"])
    return Outcome(text.normal_email(repaired), text.email_ok(repaired))


def _country_code(r: RawRow) -> Outcome:
    v = text.repair_country_code(r["country_code"], r["country"])
    return Outcome(v, text.length_is(v, 2))


def _phone(r: RawRow) -> Outcome:
    v = text.clean_phone(r["phone_number"])
    return Outcome(v, _present(v))


USERS = Contract(
    dataset="users",
    row_id="index",
    fields=(
        _row_index("index"),
        _stripped("first_name", non_empty=True),
        _stripped("last_name", non_empty=True),
        _date("date_of_birth"),
        _stripped("company"),
        Field("email_address", "string", _email, "email_address is not a valid address"),
        _stripped("address"),
        _stripped("country"),
        Field("country_code", "string", _country_code, "country_code must have 2 characters"),
        Field("phone_number", "string", _phone, "phone_number is required"),
        _date("join_date"),
        _uuid("user_uuid"),
    ),
)

# -- cards --------------------------------------------------------------------


def _card_number(r: RawRow) -> Outcome:
    v = text.digits_only(r["card_number"].cast("string"))
    return Outcome(v, _present(v))


def _expiry(r: RawRow) -> Outcome:
    return Outcome(text.strip(r["expiry_date"]), checks.expiry_ok(r["expiry_date"]))


CARDS = Contract(
    dataset="cards",
    fields=(
        Field("card_number", "string", _card_number, "card_number is required"),
        Field("expiry_date", "string", _expiry, "expiry_date must be MM/YY with month 01-12"),
        _stripped("card_provider"),
        _date("date_payment_confirmed"),
    ),
)

# -- stores -------------------------------------------------------------------


def store_contract(lenient: bool = False) -> Contract:
    """Store contract; ``lenient`` lets stores without a location pass.

    Lenient mode first turns ``N/A`` in address, locality, longitude and
    latitude into null, fills latitude from the stray ``lat`` field, and
    then allows those four to be null. A non-null coordinate must still be
    a number. The web store, whose location is ``N/A``, passes only here.
    """

    def loc(r: RawRow, name: str) -> Column:
        return text.sentinel_to_null(r[name]) if lenient else r[name]

    def address(r: RawRow) -> Outcome:
        v = text.strip(loc(r, "address"))
        return Outcome(v, F.lit(True) if lenient else _present(v))

    def longitude(r: RawRow) -> Outcome:
        raw = loc(r, "longitude")
        v = numbers.read_decimal(raw)
        return Outcome(v, raw.isNull() | v.isNotNull())

    def lat(r: RawRow) -> Outcome:
        present = F.array_contains(r["present_keys"], "lat")
        return Outcome(F.lit(None).cast("string") if lenient else r["lat"], present)

    def locality(r: RawRow) -> Outcome:
        return Outcome(text.strip(loc(r, "locality")), is_text(r, "locality"))

    def staff(r: RawRow) -> Outcome:
        v = F.when(is_text(r, "staff_numbers"), numbers.staff_count(r["staff_numbers"]))
        return Outcome(v, numbers.in_range(v, 0, 2**62))

    def latitude(r: RawRow) -> Outcome:
        raw = loc(r, "latitude")
        v = numbers.read_decimal(raw)
        if lenient:
            merged = F.coalesce(v, numbers.read_decimal(r["lat"]))
            return Outcome(merged, raw.isNull() | merged.isNotNull())
        return Outcome(v, _present(v))

    def country_code(r: RawRow) -> Outcome:
        v = text.strip(r["country_code"])
        return Outcome(v, text.length_is(v, 2))

    return Contract(
        dataset="stores",
        row_id="index",
        fields=(
            _row_index("index", minimum=0),
            Field("address", "string", address, "address is required"),
            Field("longitude", "double", longitude, "longitude must be a number or null"),
            Field("lat", "string", lat, "lat must be present"),
            Field("locality", "string", locality, "locality must be text or null"),
            _stripped("store_code", non_empty=True),
            Field("staff_numbers", "long", staff, "staff_numbers has no digits"),
            _date("opening_date"),
            _stripped("store_type"),
            Field("latitude", "double", latitude, "latitude must be a number"),
            Field("country_code", "string", country_code, "country_code must have 2 characters"),
            _stripped("continent"),
        ),
    )


STORES = store_contract()
STORES_LENIENT = store_contract(lenient=True)

# -- products -----------------------------------------------------------------


def _price(r: RawRow) -> Outcome:
    v = numbers.parse_price(r["product_price"])
    return Outcome(v, _present(v))


def _weight(r: RawRow) -> Outcome:
    v = numbers.weight_to_grams(r["weight"])
    return Outcome(v, _present(v))


def _ean(r: RawRow) -> Outcome:
    return Outcome(text.strip(r["EAN"]), checks.ean_ok(r["EAN"]))


def _removed(r: RawRow) -> Outcome:
    v = text.strip(r["removed"])
    return Outcome(v, text.one_of(v, checks.REMOVED_STATES))


PRODUCTS = Contract(
    dataset="products",
    fields=(
        _stripped("product_name"),
        Field("product_price", "double", _price, "product_price is not a pound amount"),
        Field("weight", "double", _weight, "weight has no known unit or number"),
        _stripped("category"),
        Field("EAN", "string", _ean, "EAN must be digits only"),
        _date("date_added"),
        _uuid("uuid"),
        Field("removed", "string", _removed, "removed must be Still_avaliable or Removed"),
        _stripped("product_code"),
    ),
)



def _grouped_price(r: RawRow) -> Outcome:
    v = numbers.parse_price(r["product_price"], grouped=True)
    return Outcome(v, _present(v))


def _removed_any_spelling(r: RawRow) -> Outcome:
    return _removed({"removed": F.regexp_replace(text.strip(r["removed"]), "^Still_available$", "Still_avaliable")})


#: The product rules with two more forms allowed: prices with commas between thousands, and the state spelt right.
PRODUCTS_AMENDED = replace(PRODUCTS, fields=tuple(
    replace(f, rule={"product_price": _grouped_price, "removed": _removed_any_spelling}.get(f.name, f.rule)) for f in PRODUCTS.fields
))

# -- orders -------------------------------------------------------------------


def _order_card(r: RawRow) -> Outcome:
    raw = r["card_number"].cast("string")
    return Outcome(text.strip(raw), checks.card_length_ok(raw))


def _quantity(r: RawRow) -> Outcome:
    q = r["product_quantity"].cast("double")
    ok = numbers.quantity_ok(q)
    return Outcome(F.when(ok, q).cast("decimal(10,2)"), ok)


ORDERS = Contract(
    dataset="orders",
    row_id="level_0",
    fields=(
        _row_index("level_0", optional=True),
        _row_index("index", optional=True),
        _uuid("date_uuid", loose_hyphens=True),
        _uuid("user_uuid", loose_hyphens=True),
        Field("card_number", "string", _order_card, "card_number must have 9 to 21 characters"),
        _stripped("store_code", required=False),
        _stripped("product_code", required=False),
        Field(
            "product_quantity",
            "decimal(10,2)",
            _quantity,
            "product_quantity must be null or >= 0 with at most 2 decimals",
            raw_type="double",
            optional=True,
        ),
    ),
)

#: Orders whose line number is known, as merging them needs.
ORDER_LINES = replace(ORDERS, fields=(_row_index("level_0"), *ORDERS.fields[1:]))

# -- sale times ---------------------------------------------------------------


def date_times_contract(strict: bool = False) -> Contract:
    """Sale-time contract; ``strict`` also requires a real clock time and day."""

    def timestamp(r: RawRow) -> Outcome:
        v = text.strip(r["timestamp"])
        ok = text.non_empty(v)
        if strict:
            ok = ok & dates.clock_time_ok(v)
        return Outcome(v, ok)

    def part(name: str, lo: int, hi: int) -> Field:
        def rule(r: RawRow) -> Outcome:
            v = numbers.read_integer(r[name])
            ok = numbers.in_range(v, lo, hi)
            if strict and name == "day":
                ok = ok & dates.calendar_day_text_ok(r["year"], r["month"], r["day"])
            return Outcome(v, ok)

        return Field(name, "long", rule, f"{name} must be an integer from {lo} to {hi}")

    def period(r: RawRow) -> Outcome:
        v = text.strip(r["time_period"])
        return Outcome(v, text.one_of(v, checks.TIME_PERIODS))

    return Contract(
        dataset="date_times",
        row_id="label",
        fields=(
            Field("timestamp", "string", timestamp, "timestamp must be a time of day"),
            part("month", 1, 12),
            part("year", 1900, 2100),
            part("day", 1, 31),
            Field("time_period", "string", period, "time_period is not a known period"),
            _uuid("date_uuid"),
        ),
    )


DATE_TIMES = date_times_contract()
DATE_TIMES_STRICT = date_times_contract(strict=True)
