"""DuckDB statements of what the catalogue queries return.

Each constant is one self-contained DuckDB query over the raw extracts,
registered as views under their own names (``legacy_users``,
``card_details``, ``store_responses``, ``products_csv``, ``date_details``,
``orders_table``). They restate the rules independently in another
engine's dialect (regular expressions where the library uses string
functions, ``try_strptime`` where it uses ``try_to_date``) and the tests
compare each query's result with its statement.
"""

from __future__ import annotations

# Unicode white space as Python's str.isspace sees it: ASCII white space, the
# vertical tab, the separators 0x1C-0x1F, NEL and the Z (separator) category.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS BIGINT) END)"


def _dec(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]*)?') THEN try_cast({s} AS DOUBLE) END)"


def _date(x: str) -> str:
    t = _strip(f"regexp_replace(replace({_strip(x)}, ',', ''), '[ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?$', '')")

    def p(fmt: str) -> str:
        return f"try_strptime({t}, '{fmt}')"

    return f"""(CASE
        WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN {p('%Y-%m-%d')}
        WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN {p('%Y/%m/%d')}
        WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN {p('%Y%m%d')}
        WHEN regexp_full_match({t}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') THEN coalesce({p('%d %B %Y')}, {p('%d %b %Y')})
        WHEN regexp_full_match({t}, '[A-Za-z]+ [0-9]{{1,2}} [0-9]{{4}}') THEN coalesce({p('%B %d %Y')}, {p('%b %d %Y')})
        WHEN regexp_full_match({t}, '[0-9]{{4}} [A-Za-z]+ [0-9]{{1,2}}') THEN coalesce({p('%Y %B %d')}, {p('%Y %b %d')})
        WHEN regexp_full_match({t}, '[A-Za-z]+ [0-9]{{4}} [0-9]{{1,2}}') THEN coalesce({p('%B %Y %d')}, {p('%b %Y %d')})
        WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN coalesce({p('%m/%d/%Y')}, {p('%d/%m/%Y')})
    END)::DATE"""


def _uuid_inner(x: str) -> str:
    t = _strip(x)
    return (
        f"(CASE WHEN starts_with({t}, 'urn:uuid:') THEN substr({t}, 10) "
        f"WHEN {t} LIKE '{{%}}' THEN substr({t}, 2, length({t}) - 2) ELSE {t} END)"
    )


_HEX32 = "[0-9a-fA-F]{32}"
_HEX_GROUPED = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def _uuid_ok(x: str, loose: bool = False) -> str:
    inner = _uuid_inner(x)
    if loose:
        return f"coalesce(regexp_full_match(replace({inner}, '-', ''), '{_HEX32}'), false)"
    return f"coalesce(regexp_full_match({inner}, '{_HEX32}|{_HEX_GROUPED}'), false)"


def _uuid(x: str, loose: bool = False) -> str:
    h = f"lower(replace({_uuid_inner(x)}, '-', ''))"
    grouped = (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )
    return f"(CASE WHEN {_uuid_ok(x, loose)} THEN {grouped} END)"


def _ok(x: str) -> str:
    return f"coalesce({x}, false)"


_CLOCK = "([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def _clock_ok(x: str) -> str:
    t = _strip(x)
    parts = [f"try_cast(regexp_extract({t}, '^{_CLOCK}$', {i}) AS INTEGER)" for i in (1, 2, 3)]
    return _ok(
        f"regexp_full_match({t}, '{_CLOCK}') AND {parts[0]} <= 23 AND {parts[1]} <= 59 AND {parts[2]} <= 61"
    )


def _day_ok(y: str, m: str, d: str) -> str:
    yi, mi, di = _int(y), _int(m), _int(d)
    return _ok(
        f"CASE WHEN {mi} BETWEEN 1 AND 12 AND {yi} BETWEEN 1 AND 9999 AND {di} >= 1 "
        f"THEN {di} <= day(last_day(make_date({yi}::INTEGER, {mi}::INTEGER, 1))) END"
    )


def _price(x: str) -> str:
    s = f"regexp_replace({_strip(x)}, '^£', '')"
    return f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast({s} AS DOUBLE) END)"


def _grams(x: str) -> str:
    t = f"lower({_strip(x)})"
    n = f"regexp_replace({t}, '[^0-9.]', '', 'g')"
    factor = (
        f"(CASE WHEN contains({t}, 'ml') THEN 1.0 WHEN contains({t}, 'kg') THEN 1000.0 "
        f"WHEN contains({t}, 'g') THEN 1.0 WHEN contains({t}, 'oz') THEN 28.3495 END)"
    )
    return f"(CASE WHEN regexp_full_match({n}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN try_cast({n} AS DOUBLE) * {factor}::DOUBLE END)"


def _weight_class(w: str, scale: float = 1.0) -> str:
    return (
        f"(CASE WHEN {w} IS NULL OR isnan({w}) THEN NULL WHEN {w} < {2 * scale} THEN 'Light' "
        f"WHEN {w} < {40 * scale} THEN 'Mid_Sized' WHEN {w} < {140 * scale} THEN 'Heavy' ELSE 'Truck_Required' END)"
    )


def _missing(c: str) -> str:
    return f"(CASE WHEN {c} IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'None') THEN NULL ELSE {c} END)"


def _phone(x: str) -> str:
    v = _strip(x)
    v = f"regexp_replace({v}, '^\\+[0-9]{{2,3}}\\(0\\)|^001[- ]?', '')"
    v = f"regexp_replace({v}, '^\\(0\\)|^\\(00\\)|\\(', '', 'g')"
    v = f"replace({v}, ')', '')"
    v = f"regexp_replace({v}, '^[0-9]{{2,3}}', '')"
    v = f"replace(replace(replace({v}, '-', ', '), '.', ', '), 'x', ' ext ')"
    return _strip(v)


_EMAIL = f"[^@{_WS[1:-1]}]+@(?:[\\pL0-9-]+\\.)+[\\pL0-9-]+"


def _email_repaired(x: str) -> str:
    return f"replace({_strip(x)}, '@@', '@')"


def _email_ok(x: str) -> str:
    return _ok(f"regexp_full_match({_email_repaired(x)}, '{_EMAIL}')")


def _country_code(code: str, country: str) -> str:
    return f"(CASE WHEN {code} = 'GGB' AND {_strip(country)} = 'United Kingdom' THEN 'GB' ELSE {_strip(code)} END)"


# -- per-row rules -----------------------------------------------------------------

CHECK_EXPIRY = f"""
SELECT expiry_date, {_ok(f"regexp_full_match({_strip('expiry_date')}, '(0[1-9]|1[0-2])/[0-9]{{2}}')")} AS ok
FROM card_details
"""

CHECK_EAN = f"""
SELECT unnamed_0, {_ok(f"regexp_full_match({_strip(_missing('EAN'))}, '[0-9]+')")} AS ok
FROM products_csv
"""

CHECK_CARD_LENGTH = """
SELECT DISTINCT level_0, coalesce(length(card_number) BETWEEN 9 AND 21, false) AS ok
FROM orders_table
"""

CHECK_QUANTITY = """
SELECT DISTINCT level_0,
       coalesce(product_quantity IS NULL OR (isfinite(product_quantity) AND product_quantity >= 0
                AND product_quantity < 1e8 AND product_quantity = round(product_quantity, 2)), false) AS ok
FROM orders_table
"""

CHECK_RANGE = f"""
SELECT label,
       {_ok(f"{_int('month')} BETWEEN 1 AND 12")} AS month_ok,
       {_ok(f"{_int('year')} BETWEEN 1900 AND 2100")} AS year_ok,
       {_ok(f"{_int('day')} BETWEEN 1 AND 31")} AS day_ok
FROM date_details
"""

CHECK_ENUM = f"""
SELECT label, {_ok(f"{_strip('time_period')} IN ('Morning', 'Midday', 'Evening', 'Late_Hours')")} AS ok
FROM date_details
"""

CHECK_TIME_OF_DAY = f"""
SELECT label, {_clock_ok('timestamp')} AS ok FROM date_details
"""

CHECK_CALENDAR_DAY = f"""
SELECT label, {_day_ok('year', 'month', 'day')} AS ok FROM date_details
"""

CHECK_LENGTH = f"""
SELECT "index",
       {_ok(f"length({_strip('first_name')}) >= 1")} AS first_name_ok,
       {_ok(f"length({_strip('last_name')}) >= 1")} AS last_name_ok,
       {_ok(f"length({_country_code('country_code', 'country')}) = 2")} AS country_code_ok
FROM legacy_users
"""

CLEAN_CARD_NUMBER = """
SELECT card_number AS card_number_raw, regexp_replace(card_number, '[^0-9]', '', 'g') AS card_number
FROM card_details
"""

PARSE_PRICE = f"""
SELECT unnamed_0, {_price(_missing('product_price'))} AS product_price FROM products_csv
"""

WEIGHT_TO_GRAMS = f"""
SELECT unnamed_0, {_grams(_missing('weight'))} AS weight FROM products_csv
"""

WEIGHT_CLASS = f"""
SELECT unnamed_0, weight, {_weight_class('weight')} AS weight_class
FROM (SELECT unnamed_0, {_grams(_missing('weight'))} AS weight FROM products_csv)
"""

WEIGHT_CLASS_KG = f"""
SELECT unnamed_0, weight, {_weight_class('weight', 1000.0)} AS weight_class
FROM (SELECT unnamed_0, {_grams(_missing('weight'))} AS weight FROM products_csv)
"""

NORMALIZE_UUID = f"""
SELECT "index", {_uuid('user_uuid')} AS user_uuid FROM legacy_users
"""

REPAIR_COUNTRY_CODE = f"""
SELECT "index", {_country_code('country_code', 'country')} AS country_code,
       {_ok(f"length({_country_code('country_code', 'country')}) = 2")} AS valid
FROM legacy_users
"""

CLEAN_PHONE = f"""
SELECT "index", {_phone('phone_number')} AS phone_number FROM legacy_users
"""

CLEAN_EMAIL = f"""
SELECT "index",
       CASE WHEN {_email_ok('email_address')}
            THEN split_part({_email_repaired('email_address')}, '@', 1) || '@' || lower(split_part({_email_repaired('email_address')}, '@', 2))
       END AS email_address,
       {_email_ok('email_address')} AS valid
FROM legacy_users
"""

_USER_TEXT = ("first_name", "last_name", "date_of_birth", "company", "email_address", "address",
              "country", "country_code", "phone_number", "join_date", "user_uuid")

STRIP_STRINGS = "SELECT \"index\", " + ", ".join(f"{_strip(c)} AS {c}" for c in _USER_TEXT) + " FROM legacy_users"

NORMALIZE_DATES = f"""
SELECT "index", {_date('date_of_birth')} AS date_of_birth, {_date('join_date')} AS join_date FROM legacy_users
"""

# -- scans -----------------------------------------------------------------------

JDBC_SCAN = "SELECT * FROM orders_table"

CONTRACT_PROJECT = """
SELECT level_0, "index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity
FROM orders_table
"""

PAGED_TABLE_SCAN = """
SELECT page, card_number, expiry_date, card_provider, date_payment_confirmed FROM card_details
"""

JSON_TABLE_SCAN = "SELECT label, timestamp, month, year, day, time_period, date_uuid FROM date_details"

# -- cleaned tables ----------------------------------------------------------------

_ORDERS_VALID = f"""
SELECT level_0, "index", {_uuid('date_uuid', True)} AS date_uuid, {_uuid('user_uuid', True)} AS user_uuid,
       {_strip('card_number')} AS card_number, {_strip('store_code')} AS store_code,
       {_strip('product_code')} AS product_code, product_quantity::DECIMAL(10, 2) AS product_quantity
FROM orders_table
WHERE {_uuid_ok('date_uuid', True)} AND {_uuid_ok('user_uuid', True)}
  AND coalesce(length(card_number) BETWEEN 9 AND 21, false)
  AND (product_quantity IS NULL OR (isfinite(product_quantity) AND product_quantity >= 0
       AND product_quantity < 1e8 AND product_quantity = round(product_quantity, 2)))
"""

CLEAN_ORDERS = _ORDERS_VALID


def _date_times(strict: bool) -> str:
    extra = f" AND {_clock_ok('timestamp')} AND {_day_ok('year', 'month', 'day')}" if strict else ""
    return f"""
SELECT {_strip('timestamp')} AS timestamp, {_int('month')} AS month, {_int('year')} AS year,
       {_int('day')} AS day, {_strip('time_period')} AS time_period, {_uuid('date_uuid')} AS date_uuid
FROM date_details
WHERE coalesce(length({_strip('timestamp')}) >= 1, false)
  AND {_ok(f"{_int('month')} BETWEEN 1 AND 12")} AND {_ok(f"{_int('year')} BETWEEN 1900 AND 2100")}
  AND {_ok(f"{_int('day')} BETWEEN 1 AND 31")}
  AND {_ok(f"{_strip('time_period')} IN ('Morning', 'Midday', 'Evening', 'Late_Hours')")}
  AND {_uuid_ok('date_uuid')}{extra}
"""


CLEAN_DATE_TIMES = _date_times(False)
CLEAN_DATE_TIMES_STRICT = _date_times(True)

_PRODUCT_CELLS = "(SELECT " + ", ".join(
    ["unnamed_0"] + [f"{_missing(c)} AS {c}" for c in (
        "product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid", "removed", "product_code")]
) + " FROM products_csv)"

CLEAN_PRODUCTS = f"""
SELECT {_strip('product_name')} AS product_name, {_price('product_price')} AS product_price,
       {_grams('weight')} AS weight, {_strip('category')} AS category, {_strip('EAN')} AS EAN,
       {_date('date_added')} AS date_added, {_uuid('uuid')} AS uuid, {_strip('removed')} AS removed,
       {_strip('product_code')} AS product_code
FROM {_PRODUCT_CELLS}
WHERE product_name IS NOT NULL AND {_price('product_price')} IS NOT NULL AND {_grams('weight')} IS NOT NULL
  AND category IS NOT NULL AND {_ok(f"regexp_full_match({_strip('EAN')}, '[0-9]+')")}
  AND {_date('date_added')} IS NOT NULL AND {_uuid_ok('uuid')}
  AND {_ok(f"{_strip('removed')} IN ('Still_avaliable', 'Removed')")} AND product_code IS NOT NULL
"""

CLEAN_CARDS = f"""
SELECT regexp_replace(card_number, '[^0-9]', '', 'g') AS card_number, {_strip('expiry_date')} AS expiry_date,
       {_strip('card_provider')} AS card_provider, {_date('date_payment_confirmed')} AS date_payment_confirmed
FROM card_details
WHERE card_number IS NOT NULL
  AND {_ok(f"regexp_full_match({_strip('expiry_date')}, '(0[1-9]|1[0-2])/[0-9]{{2}}')")}
  AND card_provider IS NOT NULL AND {_date('date_payment_confirmed')} IS NOT NULL
"""

CLEAN_USERS = f"""
SELECT "index", {_strip('first_name')} AS first_name, {_strip('last_name')} AS last_name,
       {_date('date_of_birth')} AS date_of_birth, {_strip('company')} AS company,
       split_part({_email_repaired('email_address')}, '@', 1) || '@' || lower(split_part({_email_repaired('email_address')}, '@', 2)) AS email_address,
       {_strip('address')} AS address, {_strip('country')} AS country,
       {_country_code('country_code', 'country')} AS country_code, {_phone('phone_number')} AS phone_number,
       {_date('join_date')} AS join_date, {_uuid('user_uuid')} AS user_uuid
FROM legacy_users
WHERE "index" IS NOT NULL
  AND coalesce(length({_strip('first_name')}) >= 1, false) AND coalesce(length({_strip('last_name')}) >= 1, false)
  AND {_date('date_of_birth')} IS NOT NULL AND company IS NOT NULL AND {_email_ok('email_address')}
  AND address IS NOT NULL AND country IS NOT NULL
  AND {_ok(f"length({_country_code('country_code', 'country')}) = 2")}
  AND phone_number IS NOT NULL AND {_date('join_date')} IS NOT NULL AND {_uuid_ok('user_uuid')}
"""

# -- store records -------------------------------------------------------------------

_KEYS = ("index", "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
         "opening_date", "store_type", "latitude", "country_code", "continent")


def _field(k: str) -> str:
    return f"CASE WHEN json_valid(body) THEN json_extract_string(body, '$.{k}') END AS \"{k}\""


_RECORDS = (
    "(SELECT store_number, "
    + ", ".join(_field(k) for k in _KEYS)
    + ", CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), 'lat') ELSE false END AS has_lat"
    + " FROM (SELECT store_number, arg_max(body, attempt) AS body FROM store_responses WHERE status = 200 GROUP BY store_number))"
)

SENTINEL_TO_NULL = "SELECT store_number, " + ", ".join(
    f"CASE WHEN {_strip(c)} = 'N/A' THEN NULL ELSE {_strip(c)} END AS {c}"
    for c in ("address", "locality", "longitude", "latitude")
) + f" FROM {_RECORDS}"

MERGE_LATITUDE = f"SELECT store_number, coalesce({_dec('latitude')}, {_dec('lat')}) AS latitude FROM {_RECORDS}"

CLEAN_STAFF_COUNT = f"""
SELECT store_number,
       CASE WHEN length(regexp_replace({_strip('staff_numbers')}, '[^0-9]', '', 'g')) > 0
            THEN try_cast(regexp_replace({_strip('staff_numbers')}, '[^0-9]', '', 'g') AS BIGINT) END AS staff_numbers
FROM {_RECORDS}
"""

COERCE_REQUIRED = f"""
SELECT store_number, {_int('"index"')} AS "index", {_dec('longitude')} AS longitude, {_dec('latitude')} AS latitude,
       {_int('"index"')} IS NOT NULL AS index_ok, (longitude IS NULL OR {_dec('longitude')} IS NOT NULL) AS longitude_ok,
       {_dec('latitude')} IS NOT NULL AS latitude_ok
FROM {_RECORDS}
"""

REST_FANOUT_SCAN = (
    "SELECT store_number, attempts, ok, "
    + ", ".join(f"CASE WHEN ok AND json_valid(body) THEN json_extract_string(body, '$.{k}') END AS \"{k}\"" for k in _KEYS)
    + """ FROM (
    SELECT store_number,
           coalesce(min(attempt) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3), 3)::INTEGER AS attempts,
           min(attempt) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) IS NOT NULL AS ok,
           arg_min(body, attempt) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) AS body
    FROM store_responses GROUP BY store_number)"""
)

_LOC = {c: f"(CASE WHEN {_strip(c)} = 'N/A' THEN NULL ELSE {c} END)" for c in ("address", "locality", "longitude", "latitude")}

CLEAN_STORES_LENIENT = f"""
SELECT {_int('"index"')} AS "index", {_strip(_LOC['address'])} AS address, {_dec(_LOC['longitude'])} AS longitude,
       CAST(NULL AS VARCHAR) AS lat, {_strip(_LOC['locality'])} AS locality, {_strip('store_code')} AS store_code,
       try_cast(regexp_replace({_strip('staff_numbers')}, '[^0-9]', '', 'g') AS BIGINT) AS staff_numbers,
       {_date('opening_date')} AS opening_date, {_strip('store_type')} AS store_type,
       coalesce({_dec(_LOC['latitude'])}, {_dec('lat')}) AS latitude, {_strip('country_code')} AS country_code,
       {_strip('continent')} AS continent
FROM {_RECORDS}
WHERE {_ok(f"{_int('\"index\"')} >= 0")}
  AND ({_LOC['longitude']} IS NULL OR {_dec(_LOC['longitude'])} IS NOT NULL)
  AND has_lat AND coalesce(length({_strip('store_code')}) >= 1, false)
  AND try_cast(regexp_replace({_strip('staff_numbers')}, '[^0-9]', '', 'g') AS BIGINT) IS NOT NULL
  AND {_date('opening_date')} IS NOT NULL AND store_type IS NOT NULL
  AND ({_LOC['latitude']} IS NULL OR {_dec(_LOC['latitude'])} IS NOT NULL)
  AND coalesce(length({_strip('country_code')}) = 2, false) AND continent IS NOT NULL
"""

# -- reports -----------------------------------------------------------------------

_SALES = f"""
WITH o AS ({CLEAN_ORDERS}), p AS ({CLEAN_PRODUCTS}), d AS ({CLEAN_DATE_TIMES})
SELECT d.year, d.month, p.product_price::DECIMAL(18, 2) * o.product_quantity AS sales
FROM o JOIN p ON o.product_code = p.product_code JOIN d ON o.date_uuid = d.date_uuid
"""

TOP_SALES_MONTHS = f"""
SELECT sum(sales)::DECIMAL(38, 4) AS total_sales, month::VARCHAR AS month
FROM ({_SALES}) GROUP BY month ORDER BY total_sales DESC, month ASC LIMIT 6
"""

TOP_YEAR_MONTHS = f"""
SELECT sum(sales)::DECIMAL(38, 4) AS total_sales, year::VARCHAR AS year, month::VARCHAR AS month
FROM ({_SALES}) GROUP BY year, month ORDER BY total_sales DESC, year ASC, month ASC LIMIT 10
"""

STORES_BY_COUNTRY = f"""
SELECT country_code AS country, count(*) AS total_no_stores FROM ({CLEAN_STORES_LENIENT})
GROUP BY country_code ORDER BY total_no_stores DESC, country ASC NULLS LAST
"""

TOP_LOCALITIES = f"""
SELECT locality, count(*) AS total_no_stores FROM ({CLEAN_STORES_LENIENT})
GROUP BY locality ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7
"""

STAFF_BY_COUNTRY = f"""
SELECT country_code, sum(staff_numbers)::BIGINT AS total_staff FROM ({CLEAN_STORES_LENIENT})
GROUP BY country_code ORDER BY total_staff DESC, country_code ASC NULLS LAST
"""

SALES_BY_CHANNEL = f"""
WITH o AS ({CLEAN_ORDERS}), s AS ({CLEAN_STORES_LENIENT})
SELECT count(*) AS numbers_of_sales, sum(o.product_quantity)::DECIMAL(38, 2) AS product_quantity_count,
       CASE WHEN s.store_code LIKE 'WEB%' THEN 'Web' ELSE 'Offline' END AS location
FROM o JOIN s ON o.store_code = s.store_code GROUP BY location
"""

_STORE_SALES = f"""
WITH o AS ({CLEAN_ORDERS}), p AS ({CLEAN_PRODUCTS}), s AS ({CLEAN_STORES_LENIENT})
"""

STORE_TYPE_SHARE = _STORE_SALES + """,
total AS (SELECT sum(p.product_price::DECIMAL(18, 2) * o.product_quantity) AS t FROM o JOIN p ON o.product_code = p.product_code)
SELECT s.store_type, sum(p.product_price::DECIMAL(18, 2) * o.product_quantity)::DECIMAL(38, 4) AS total_sales,
       round(sum(p.product_price::DECIMAL(18, 2) * o.product_quantity)::DECIMAL(24, 4) * 100 / (SELECT t FROM total)::DECIMAL(24, 4), 2)::DECIMAL(38, 2) AS percentage_total
FROM o JOIN p ON o.product_code = p.product_code JOIN s ON o.store_code = s.store_code
GROUP BY s.store_type ORDER BY total_sales DESC, s.store_type ASC
"""

COUNTRY_STORE_TYPE_SALES = _STORE_SALES + """
SELECT sum(p.product_price::DECIMAL(18, 2) * o.product_quantity)::DECIMAL(38, 4) AS total_sales, s.store_type, 'DE' AS country_code
FROM o JOIN p ON o.product_code = p.product_code JOIN s ON o.store_code = s.store_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type ORDER BY total_sales ASC, s.store_type ASC
"""


def _gap(fmt: str) -> str:
    return f"""
WITH o AS ({CLEAN_ORDERS}), d AS ({CLEAN_DATE_TIMES}),
t AS (
    SELECT year, ts FROM (
        SELECT d.year, CASE WHEN {_clock_ok('d.timestamp')} AND {_day_ok('d.year::VARCHAR', 'd.month::VARCHAR', 'd.day::VARCHAR')}
               THEN make_timestamp(d.year, d.month, d.day, 0, 0, 0)
                    + to_seconds(try_cast(regexp_extract(d.timestamp, '^{_CLOCK}$', 1) AS BIGINT) * 3600
                                 + try_cast(regexp_extract(d.timestamp, '^{_CLOCK}$', 2) AS BIGINT) * 60
                                 + try_cast(regexp_extract(d.timestamp, '^{_CLOCK}$', 3) AS BIGINT)) END AS ts
        FROM o JOIN d ON o.date_uuid = d.date_uuid)
    WHERE ts IS NOT NULL
),
g AS (SELECT year, ts, lead(ts) OVER (PARTITION BY year ORDER BY ts) AS nxt FROM t),
m AS (SELECT year, sum(epoch_us(nxt) - epoch_us(ts)) AS total_us, count(*) AS n FROM g WHERE nxt IS NOT NULL GROUP BY year)
SELECT year::INTEGER AS year,
       format('{fmt}', (total_us // (n * 1000)) // 3600000, ((total_us // (n * 1000)) // 60000) % 60,
              ((total_us // (n * 1000)) // 1000) % 60, (total_us // (n * 1000)) % 1000) AS actual_time_taken
FROM m ORDER BY total_us / n DESC, year ASC LIMIT 5
"""


SALE_GAP_BY_YEAR = _gap("hours: {:02d}, minutes: {:02d}, seconds: {:02d}, milliseconds: {:03d}")
SALE_GAP_BY_YEAR_NOTEBOOK = _gap("{:02d} hours, {:02d} minutes, {:02d} seconds, {:03d} milliseconds")


# -- per-field flags, for splits, error records and counts -------------------------

_USER_FLAGS = [
    ("index", '"index" IS NOT NULL'),
    ("first_name", f"coalesce(length({_strip('first_name')}) >= 1, false)"),
    ("last_name", f"coalesce(length({_strip('last_name')}) >= 1, false)"),
    ("date_of_birth", f"{_date('date_of_birth')} IS NOT NULL"),
    ("company", "company IS NOT NULL"),
    ("email_address", _email_ok("email_address")),
    ("address", "address IS NOT NULL"),
    ("country", "country IS NOT NULL"),
    ("country_code", _ok(f"length({_country_code('country_code', 'country')}) = 2")),
    ("phone_number", "phone_number IS NOT NULL"),
    ("join_date", f"{_date('join_date')} IS NOT NULL"),
    ("user_uuid", _uuid_ok("user_uuid")),
]

_CARD_FLAGS = [
    ("card_number", "card_number IS NOT NULL"),
    ("expiry_date", _ok(f"regexp_full_match({_strip('expiry_date')}, '(0[1-9]|1[0-2])/[0-9]{{2}}')")),
    ("card_provider", "card_provider IS NOT NULL"),
    ("date_payment_confirmed", f"{_date('date_payment_confirmed')} IS NOT NULL"),
]

_STAFF = f"try_cast(regexp_replace({_strip('staff_numbers')}, '[^0-9]', '', 'g') AS BIGINT)"


def _store_flags(lenient: bool) -> list[tuple[str, str]]:
    loc = _LOC if lenient else {c: c for c in _LOC}
    latitude = (
        f"({loc['latitude']} IS NULL OR {_dec(loc['latitude'])} IS NOT NULL)" if lenient
        else f"{_dec('latitude')} IS NOT NULL"
    )
    return [
        ("index", _ok(f"{_int(chr(34) + 'index' + chr(34))} >= 0")),
        ("address", "true" if lenient else "address IS NOT NULL"),
        ("longitude", f"({loc['longitude']} IS NULL OR {_dec(loc['longitude'])} IS NOT NULL)"),
        ("lat", "has_lat"),
        ("locality", "true"),
        ("store_code", f"coalesce(length({_strip('store_code')}) >= 1, false)"),
        ("staff_numbers", f"{_STAFF} IS NOT NULL"),
        ("opening_date", f"{_date('opening_date')} IS NOT NULL"),
        ("store_type", "store_type IS NOT NULL"),
        ("latitude", latitude),
        ("country_code", f"coalesce(length({_strip('country_code')}) = 2, false)"),
        ("continent", "continent IS NOT NULL"),
    ]


_PRODUCT_FLAGS = [
    ("product_name", "product_name IS NOT NULL"),
    ("product_price", f"{_price('product_price')} IS NOT NULL"),
    ("weight", f"{_grams('weight')} IS NOT NULL"),
    ("category", "category IS NOT NULL"),
    ("EAN", _ok(f"regexp_full_match({_strip('EAN')}, '[0-9]+')")),
    ("date_added", f"{_date('date_added')} IS NOT NULL"),
    ("uuid", _uuid_ok("uuid")),
    ("removed", _ok(f"{_strip('removed')} IN ('Still_avaliable', 'Removed')")),
    ("product_code", "product_code IS NOT NULL"),
]

_ORDER_FLAGS = [
    ("level_0", "true"),
    ("index", "true"),
    ("date_uuid", _uuid_ok("date_uuid", True)),
    ("user_uuid", _uuid_ok("user_uuid", True)),
    ("card_number", "coalesce(length(card_number) BETWEEN 9 AND 21, false)"),
    ("store_code", "true"),
    ("product_code", "true"),
    ("product_quantity", "coalesce(product_quantity IS NULL OR (isfinite(product_quantity) AND product_quantity >= 0 "
                         "AND product_quantity < 1e8 AND product_quantity = round(product_quantity, 2)), false)"),
]

_DATE_FLAGS = [
    ("timestamp", f"coalesce(length({_strip('timestamp')}) >= 1, false)"),
    ("month", _ok(f"{_int('month')} BETWEEN 1 AND 12")),
    ("year", _ok(f"{_int('year')} BETWEEN 1900 AND 2100")),
    ("day", _ok(f"{_int('day')} BETWEEN 1 AND 31")),
    ("time_period", _ok(f"{_strip('time_period')} IN ('Morning', 'Midday', 'Evening', 'Late_Hours')")),
    ("date_uuid", _uuid_ok("date_uuid")),
]

_CARD_ROWS = "card_details"
_PRODUCT_ROWS = _PRODUCT_CELLS
_DATASETS = [
    ("users", "legacy_users", _USER_FLAGS),
    ("cards", _CARD_ROWS, _CARD_FLAGS),
    ("stores", _RECORDS, _store_flags(True)),
    ("products", _PRODUCT_ROWS, _PRODUCT_FLAGS),
    ("date_times", "date_details", _DATE_FLAGS),
    ("orders", "orders_table", _ORDER_FLAGS),
]


def _all(flags: list[tuple[str, str]]) -> str:
    return " AND ".join(f"({f})" for _, f in flags)


CLEAN_STORES = f"""
SELECT {_int('"index"')} AS "index", {_strip('address')} AS address, {_dec('longitude')} AS longitude, lat,
       {_strip('locality')} AS locality, {_strip('store_code')} AS store_code, {_STAFF} AS staff_numbers,
       {_date('opening_date')} AS opening_date, {_strip('store_type')} AS store_type, {_dec('latitude')} AS latitude,
       {_strip('country_code')} AS country_code, {_strip('continent')} AS continent
FROM {_RECORDS}
WHERE {_all(_store_flags(False))}
"""

VALIDATE_SPLIT = f"""
SELECT "index", CASE WHEN {_all(_USER_FLAGS)} THEN 'valid' ELSE 'rejected' END AS side,
       list_filter([{", ".join(f"CASE WHEN NOT ({f}) THEN '{n}' END" for n, f in _USER_FLAGS)}], lambda x: x IS NOT NULL) AS failed_fields
FROM legacy_users
"""

ERROR_RECORDS = " UNION ALL ".join(
    f"SELECT \"index\", '{n}' AS field, CAST({'\"index\"' if n == 'index' else n} AS VARCHAR) AS input, 'failed' AS message "
    f"FROM legacy_users WHERE NOT ({f})"
    for n, f in _USER_FLAGS
)

RECONCILE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS input_rows, count(*) FILTER (WHERE {_all(flags)}) AS valid_rows, "
    f"count(*) FILTER (WHERE NOT ({_all(flags)})) AS rejected_rows, true AS balanced FROM {rows}"
    for name, rows, flags in _DATASETS
)

REJECT_SUMMARY = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, '{n}' AS field, count(*) FILTER (WHERE NOT ({f})) AS rejected_rows FROM {rows}"
    for name, rows, flags in _DATASETS
    for n, f in flags
) + ") WHERE rejected_rows > 0"

PROCESS_DATASET = f"""
SELECT 'users' AS dataset, count(*) FILTER (WHERE {_all(_USER_FLAGS)}) AS valid_rows,
       count(*) FILTER (WHERE NOT ({_all(_USER_FLAGS)})) AS rejected_rows
FROM legacy_users
"""

_DIMS = f"""
WITH u AS ({CLEAN_USERS}), c AS ({CLEAN_CARDS}), s AS ({CLEAN_STORES_LENIENT}), p AS ({CLEAN_PRODUCTS}),
     d AS ({CLEAN_DATE_TIMES}), o AS ({CLEAN_ORDERS})
"""

PRIMARY_KEY_AUDIT = _DIMS + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, count(*) AS \"rows\" "
    f"FROM {a} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k, a in [("dim_users", "user_uuid", "u"), ("dim_card_details", "card_number", "c"),
                    ("dim_store_details", "store_code", "s"), ("dim_products", "product_code", "p"),
                    ("dim_date_times", "date_uuid", "d")]
)

FOREIGN_KEY_AUDIT = _DIMS + " UNION ALL ".join(
    f"SELECT '{col}' AS fact_column, '{t}' AS dimension, o.{col} AS key_value, count(*) AS fact_rows "
    f"FROM o WHERE o.{col} IS NOT NULL AND o.{col} NOT IN (SELECT {col} FROM {a} WHERE {col} IS NOT NULL) GROUP BY o.{col}"
    for col, t, a in [("date_uuid", "dim_date_times", "d"), ("user_uuid", "dim_users", "u"),
                      ("card_number", "dim_card_details", "c"), ("store_code", "dim_store_details", "s"),
                      ("product_code", "dim_products", "p")]
)

CARD_KEY_MISMATCH = f"""
WITH c AS ({CLEAN_CARDS}), o AS ({CLEAN_ORDERS}),
orphans AS (SELECT card_number, count(*) AS n FROM o
            WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM c) GROUP BY card_number)
SELECT regexp_replace(card_number, '[^0-9]', '', 'g') IN (SELECT card_number FROM c) AS repairable,
       sum(n)::BIGINT AS orphan_rows, count(*) AS orphan_values
FROM orphans GROUP BY repairable
"""

ADD_UNKNOWN_MEMBERS = f"""
WITH s AS ({CLEAN_STORES_LENIENT}), o AS ({CLEAN_ORDERS})
SELECT * FROM s
UNION ALL
SELECT 0, 'Unknown', 0.0, NULL, 'Unknown', store_code, 0, NULL, 'Unknown', 0.0, 'Unknown', 'Unknown'
FROM (SELECT DISTINCT store_code FROM o WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM s))
"""

MAX_LENGTHS = f"""
WITH s AS ({CLEAN_STORES_LENIENT})
SELECT column_name, max_length FROM (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(max(length({c})), 0)::INTEGER AS max_length FROM s"
    for c in ("address", "lat", "locality", "store_code", "store_type", "country_code", "continent")
) + ")"

CONFORM_TYPES = f"""
WITH o AS ({CLEAN_ORDERS})
SELECT * FROM (VALUES ('date_uuid', 'UUID', 0::BIGINT), ('user_uuid', 'UUID', 0::BIGINT)) t(column_name, target_type, failed)
UNION ALL SELECT 'card_number', 'VARCHAR(' || coalesce(max(length(card_number)), 0) || ')', 0 FROM o
UNION ALL SELECT 'store_code', 'VARCHAR(' || coalesce(max(length(store_code)), 0) || ')', 0 FROM o
UNION ALL SELECT 'product_code', 'VARCHAR(' || coalesce(max(length(product_code)), 0) || ')', 0 FROM o
UNION ALL SELECT 'product_quantity', 'SMALLINT',
    count(*) FILTER (WHERE product_quantity IS NOT NULL AND (product_quantity <> floor(product_quantity)
                     OR product_quantity < -32768 OR product_quantity > 32767)) FROM o
"""


_STAR_NAMES = {
    "users": "dim_users", "cards": "dim_card_details", "stores": "dim_store_details",
    "products": "dim_products", "date_times": "dim_date_times", "orders": "orders_table",
}

BUILD_STAR = " UNION ALL ".join(
    f"SELECT '{_STAR_NAMES[name]}' AS table_name, count(*) AS input_rows, "
    f"count(*) FILTER (WHERE {_all(flags)}) AS loaded_rows, "
    f"count(*) FILTER (WHERE NOT ({_all(flags)})) AS rejected_rows FROM {rows}"
    for name, rows, flags in _DATASETS
)

# Warehouse type of each star column: (table, column, kind, width); width None
# means the longest value found.
_TARGETS = [
    ("orders_table", "date_uuid", "UUID", None), ("orders_table", "user_uuid", "UUID", None),
    ("orders_table", "card_number", "VARCHAR", None), ("orders_table", "store_code", "VARCHAR", None),
    ("orders_table", "product_code", "VARCHAR", None), ("orders_table", "product_quantity", "SMALLINT", None),
    ("dim_users", "first_name", "VARCHAR", 255), ("dim_users", "last_name", "VARCHAR", 255),
    ("dim_users", "date_of_birth", "DATE", None), ("dim_users", "country_code", "VARCHAR", None),
    ("dim_users", "join_date", "DATE", None), ("dim_users", "user_uuid", "UUID", None),
    ("dim_store_details", "longitude", "FLOAT", None), ("dim_store_details", "locality", "VARCHAR", 255),
    ("dim_store_details", "store_code", "VARCHAR", None), ("dim_store_details", "staff_numbers", "SMALLINT", None),
    ("dim_store_details", "opening_date", "DATE", None), ("dim_store_details", "store_type", "VARCHAR", 255),
    ("dim_store_details", "latitude", "FLOAT", None), ("dim_store_details", "country_code", "VARCHAR", 10),
    ("dim_store_details", "continent", "VARCHAR", 255),
    ("dim_products", "product_name", "VARCHAR", 255), ("dim_products", "product_price", "FLOAT", None),
    ("dim_products", "weight", "FLOAT", None), ("dim_products", "category", "VARCHAR", 255),
    ("dim_products", "date_added", "DATE", None), ("dim_products", "uuid", "UUID", None),
    ("dim_products", "removed", "VARCHAR", 20), ("dim_products", "product_code", "VARCHAR", None),
    ("dim_products", "weight_class", "VARCHAR", 20),
    ("dim_date_times", "month", "VARCHAR", 50), ("dim_date_times", "year", "VARCHAR", 50),
    ("dim_date_times", "day", "VARCHAR", 50), ("dim_date_times", "time_period", "VARCHAR", 50),
    ("dim_date_times", "date_uuid", "UUID", None),
    ("dim_card_details", "card_number", "VARCHAR", None), ("dim_card_details", "expiry_date", "VARCHAR", 7),
    ("dim_card_details", "date_payment_confirmed", "DATE", None),
]

_STAR_CTES = {
    "orders_table": CLEAN_ORDERS, "dim_users": CLEAN_USERS, "dim_store_details": CLEAN_STORES_LENIENT,
    "dim_products": f"SELECT *, {_weight_class('weight')} AS weight_class FROM ({CLEAN_PRODUCTS})",
    "dim_date_times": CLEAN_DATE_TIMES, "dim_card_details": CLEAN_CARDS,
}


def _target_row(table: str, column: str, kind: str, width) -> str:
    c = f"CAST({column} AS VARCHAR)"
    if kind == "VARCHAR":
        label = f"'VARCHAR({width})'" if width else f"'VARCHAR(' || coalesce(max(length({c})), 0) || ')'"
        failed = f"count(*) FILTER (WHERE length({c}) > {width})" if width else "count(*) FILTER (WHERE false)"
    elif kind == "UUID":
        label, failed = "'UUID'", f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {_uuid_ok(c)})"
    elif kind == "SMALLINT":
        label = "'SMALLINT'"
        failed = (f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({column} <> floor({column}) "
                  f"OR {column} < -32768 OR {column} > 32767))")
    else:
        label, failed = f"'{kind}'", "count(*) FILTER (WHERE false)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {label} AS target_type, "
            f"({failed})::BIGINT AS failed FROM t_{table}")


CONFORM_STAR = (
    "WITH " + ", ".join(f"t_{t} AS ({sql})" for t, sql in _STAR_CTES.items()) + " "
    + " UNION ALL ".join(_target_row(*t) for t in _TARGETS)
)

# -- deliveries, the sales mart and what is read from it ---------------------------------

MERGE_ORDERS = f"SELECT DISTINCT * FROM ({CLEAN_ORDERS})"

_PRICE = "product_price::DECIMAL(18, 2)"

STREAM_STORE_SALES = f"""
SELECT store_code, count(*) AS numbers_of_sales, coalesce(sum({_PRICE} * product_quantity), 0)::DECIMAL(38, 4) AS total_sales
FROM ({CLEAN_ORDERS}) JOIN ({CLEAN_PRODUCTS}) USING (product_code) GROUP BY store_code
"""


def _agreed(table: str, key: str, **values: str) -> str:
    """A sub-query with one row for each key; a value counts if all rows with that key have it."""
    columns = ", ".join(
        f"CASE WHEN count({v}) = count(*) AND count(DISTINCT {v}) = 1 THEN any_value({v}) END AS {name}" for name, v in values.items()
    )
    return f"(SELECT {key}, {columns} FROM ({table}) GROUP BY {key})"


_SALE_TIME = f"""CASE WHEN {_day_ok('year::VARCHAR', 'month::VARCHAR', 'day::VARCHAR')} AND {_clock_ok('timestamp')}
    THEN make_date(year::INTEGER, month::INTEGER, day::INTEGER)::TIMESTAMP
        + to_hours(split_part(timestamp, ':', 1)::INTEGER) + to_minutes(split_part(timestamp, ':', 2)::INTEGER)
        + to_seconds(split_part(timestamp, ':', 3)::INTEGER) END"""

BUILD_SALES_MART = f"""
SELECT level_0, sale_time, user_uuid, customer_country_code, card_provider, store_code, store_type, store_country_code,
       product_code, category, product_quantity, (price * product_quantity)::DECIMAL(38, 4) AS sales
FROM ({MERGE_ORDERS})
LEFT JOIN {_agreed(CLEAN_DATE_TIMES, 'date_uuid', sale_time=_SALE_TIME)} USING (date_uuid)
LEFT JOIN {_agreed(CLEAN_USERS, 'user_uuid', customer_country_code='country_code')} USING (user_uuid)
LEFT JOIN {_agreed(CLEAN_CARDS, 'card_number', card_provider='card_provider')} USING (card_number)
LEFT JOIN {_agreed(CLEAN_STORES_LENIENT, 'store_code', store_type='store_type', store_country_code='country_code')} USING (store_code)
LEFT JOIN {_agreed(CLEAN_PRODUCTS, 'product_code', category='category', price=_PRICE)} USING (product_code)
"""

CUSTOMER_SALES = f"""
SELECT user_uuid, count(level_0) AS numbers_of_sales, coalesce(sum(product_quantity), 0)::DECIMAL(38, 2) AS units,
       coalesce(sum(sales), 0)::DECIMAL(38, 4) AS total_sales, min(sale_time) AS first_sale, max(sale_time) AS last_sale
FROM (SELECT DISTINCT user_uuid FROM ({CLEAN_USERS})) LEFT JOIN ({BUILD_SALES_MART}) USING (user_uuid) GROUP BY user_uuid
"""

#: Distance on a sphere, by the angle between two directions.
_KM = """CASE WHEN a.x = b.x AND a.y = b.y AND a.z = b.z THEN 0 ELSE
    6371 * 2 * asin(least(1, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2)) END"""

STORE_REVIEW = f"""
WITH s AS ({CLEAN_STORES_LENIENT}),
     sold AS (SELECT store_code, count(*) AS n, sum(sales) AS total, max(sale_time) AS last_sale FROM ({BUILD_SALES_MART}) GROUP BY store_code),
     placed AS (SELECT "index" AS i, cos(radians(latitude)) * cos(radians(longitude)) AS x,
                       cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
                FROM s WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
     near AS (SELECT a.i, min((({_KM})::DOUBLE, b.i)) AS best FROM placed a JOIN placed b ON a.i <> b.i GROUP BY a.i)
SELECT s."index", s.store_code, s.locality, s.staff_numbers, coalesce(n, 0) AS numbers_of_sales,
       coalesce(total, 0)::DECIMAL(38, 4) AS total_sales, last_sale, best[2] AS nearest_index, best[1] AS nearest_km
FROM s LEFT JOIN sold USING (store_code) LEFT JOIN near ON near.i = s."index"
"""

RELATED_PRODUCTS = f"""
WITH sale AS (SELECT product_code FROM ({CLEAN_PRODUCTS}) GROUP BY product_code HAVING bool_and(removed = 'Still_avaliable')),
     bought AS (SELECT DISTINCT user_uuid, product_code FROM ({CLEAN_ORDERS}) JOIN sale USING (product_code)),
     pairs AS (SELECT a.product_code, b.product_code AS related_product_code, count(*) AS customers
               FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code GROUP BY ALL)
SELECT product_code, row_number() OVER (PARTITION BY product_code ORDER BY customers DESC, related_product_code) AS rank,
       related_product_code, customers FROM pairs QUALIFY rank <= 10
"""

REPAIR_STAR = _DIMS + """,
relinked AS (SELECT o.* REPLACE (CASE WHEN card_number NOT IN (SELECT card_number FROM c)
        AND regexp_replace(card_number, '[^0-9]', '', 'g') IN (SELECT card_number FROM c)
        THEN regexp_replace(card_number, '[^0-9]', '', 'g') ELSE card_number END AS card_number), o.card_number AS old FROM o)
""" + " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, (SELECT count(*) FROM {a}) AS loaded_rows,
        (SELECT count(*) - count(DISTINCT {k}) FROM {a}) AS merged_rows,
        (SELECT count(DISTINCT {k}) FROM relinked WHERE {k} NOT IN (SELECT {k} FROM {a})) AS added_rows,
        {"(SELECT count(*) FROM relinked WHERE card_number <> old)" if a == "c" else "0"} AS relinked_rows"""
    for t, k, a in [("dim_users", "user_uuid", "u"), ("dim_card_details", "card_number", "c"), ("dim_store_details", "store_code", "s"),
                    ("dim_products", "product_code", "p"), ("dim_date_times", "date_uuid", "d")]
)

SALES_TREND = f"""
WITH sold AS (SELECT make_date(year::INTEGER, month::INTEGER, 1) AS month_start, sum(sales) AS sales FROM ({_SALES}) GROUP BY ALL),
     months AS (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM sold),
     every AS (SELECT month_start, coalesce(sales, 0)::DECIMAL(38, 4) AS total_sales FROM months LEFT JOIN sold USING (month_start))
SELECT now.month_start, now.total_sales, past.total_sales AS previous_year_sales,
       CASE WHEN past.total_sales > 0 THEN
           round(100 * (now.total_sales - past.total_sales)::DOUBLE / past.total_sales::DOUBLE, 2)::DECIMAL(38, 2) END AS change_percent
FROM every now LEFT JOIN every past ON past.month_start = now.month_start - INTERVAL 1 YEAR ORDER BY now.month_start
"""

#: Only rows that the amended rules read differently: none of them passed before.
_REPRICED = f"""(SELECT * REPLACE (
        CASE WHEN regexp_full_match({_strip('product_price')}, '£?-?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]+)?')
            THEN replace(product_price, ',', '') ELSE product_price END AS product_price,
        CASE WHEN {_strip('removed')} = 'Still_available' THEN 'Still_avaliable' ELSE removed END AS removed)
    FROM {_PRODUCT_CELLS} WHERE product_price LIKE '%,%' OR {_strip('removed')} = 'Still_available')"""

REPLAY_PRODUCT_REJECTS = f"""
SELECT *, CASE WHEN weight < 2 THEN 'Light' WHEN weight < 40 THEN 'Mid_Sized' WHEN weight < 140 THEN 'Heavy' ELSE 'Truck_Required' END AS weight_class
FROM ({CLEAN_PRODUCTS.replace(_PRODUCT_CELLS, _REPRICED)})
"""


def oracle_sql() -> dict[str, str]:
    """Query name to its DuckDB statement."""
    return {
        "check_expiry": CHECK_EXPIRY,
        "check_ean": CHECK_EAN,
        "check_card_length": CHECK_CARD_LENGTH,
        "check_quantity": CHECK_QUANTITY,
        "check_range": CHECK_RANGE,
        "check_enum": CHECK_ENUM,
        "check_time_of_day": CHECK_TIME_OF_DAY,
        "check_calendar_day": CHECK_CALENDAR_DAY,
        "check_length": CHECK_LENGTH,
        "clean_card_number": CLEAN_CARD_NUMBER,
        "parse_price": PARSE_PRICE,
        "weight_to_grams": WEIGHT_TO_GRAMS,
        "weight_class": WEIGHT_CLASS,
        "weight_class_kg": WEIGHT_CLASS_KG,
        "normalize_uuid": NORMALIZE_UUID,
        "repair_country_code": REPAIR_COUNTRY_CODE,
        "clean_phone": CLEAN_PHONE,
        "clean_email": CLEAN_EMAIL,
        "strip_strings": STRIP_STRINGS,
        "normalize_dates": NORMALIZE_DATES,
        "jdbc_scan": JDBC_SCAN,
        "contract_project": CONTRACT_PROJECT,
        "paged_table_scan": PAGED_TABLE_SCAN,
        "json_table_scan": JSON_TABLE_SCAN,
        "clean_orders": CLEAN_ORDERS,
        "clean_date_times": CLEAN_DATE_TIMES,
        "clean_date_times_strict": CLEAN_DATE_TIMES_STRICT,
        "clean_products": CLEAN_PRODUCTS,
        "clean_cards": CLEAN_CARDS,
        "clean_users": CLEAN_USERS,
        "sentinel_to_null": SENTINEL_TO_NULL,
        "merge_latitude": MERGE_LATITUDE,
        "clean_staff_count": CLEAN_STAFF_COUNT,
        "coerce_required": COERCE_REQUIRED,
        "rest_fanout_scan": REST_FANOUT_SCAN,
        "clean_stores_lenient": CLEAN_STORES_LENIENT,
        "top_sales_months": TOP_SALES_MONTHS,
        "top_year_months": TOP_YEAR_MONTHS,
        "stores_by_country": STORES_BY_COUNTRY,
        "top_localities": TOP_LOCALITIES,
        "staff_by_country": STAFF_BY_COUNTRY,
        "sales_by_channel": SALES_BY_CHANNEL,
        "store_type_share": STORE_TYPE_SHARE,
        "country_store_type_sales": COUNTRY_STORE_TYPE_SALES,
        "sale_gap_by_year": SALE_GAP_BY_YEAR,
        "sale_gap_by_year_notebook": SALE_GAP_BY_YEAR_NOTEBOOK,
        "clean_stores": CLEAN_STORES,
        "validate_split": VALIDATE_SPLIT,
        "error_records": ERROR_RECORDS,
        "reconcile_counts": RECONCILE_COUNTS,
        "reject_summary": REJECT_SUMMARY,
        "process_dataset": PROCESS_DATASET,
        "primary_key_audit": PRIMARY_KEY_AUDIT,
        "foreign_key_audit": FOREIGN_KEY_AUDIT,
        "card_key_mismatch": CARD_KEY_MISMATCH,
        "add_unknown_members": ADD_UNKNOWN_MEMBERS,
        "max_lengths": MAX_LENGTHS,
        "conform_types": CONFORM_TYPES,
        "table_overwrite": CLEAN_USERS,
        "load_users": CLEAN_USERS,
        "load_cards": CLEAN_CARDS,
        "load_stores": CLEAN_STORES_LENIENT,
        "load_date_times": CLEAN_DATE_TIMES,
        "load_orders": CLEAN_ORDERS,
        "stream_clean_orders": CLEAN_ORDERS,
        "stream_clean_date_times": CLEAN_DATE_TIMES,
        "build_star": BUILD_STAR,
        "conform_star": CONFORM_STAR,
        "merge_orders": MERGE_ORDERS,
        "stream_store_sales": STREAM_STORE_SALES,
        "build_sales_mart": BUILD_SALES_MART,
        "customer_sales": CUSTOMER_SALES,
        "sales_trend": SALES_TREND,
        "store_review": STORE_REVIEW,
        "related_products": RELATED_PRODUCTS,
        "repair_star": REPAIR_STAR,
        "replay_product_rejects": REPLAY_PRODUCT_REJECTS,
    }
