"""Runnable jobs over a folder of raw extracts.

Each function takes a session and the folder that holds the six raw
extracts as Parquet tables (``legacy_users``, ``card_details``,
``store_responses``, ``products_csv``, ``date_details``, ``orders_table``)
and returns a lazy DataFrame. Jobs that load tables write them under the
warehouse root of that folder (see :func:`tillstar.session.warehouse_root`)
and return the tables as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import checks, dates, numbers, text, uuids
from tillstar.operators import conform, integrity, profile
from tillstar.operators import contracts as C
from tillstar.operators import validate as V
from tillstar.plans import deliveries, jobs, mart, related, repair, reports, star, upload
from tillstar.plans.lateness import late_entries
from tillstar.plans.replay import Replay
from tillstar.plans.star import Star, product_cells, store_records, with_weight_class
from tillstar.plans.upload import Database, FolderDatabase
from tillstar.session import warehouse_root
from tillstar.sources import sinks
from tillstar.sources.database import read_table
from tillstar.sources.delimited import read_csv
from tillstar.sources.extracts import RAW_SCHEMAS, USER_TEXT, Extracts
from tillstar.sources.pages import union_page_tables
from tillstar.sources.rest import STORE_KEYS, is_text, parse_store_records, replay_responses
from tillstar.streaming.totals import start_store_totals, store_totals
from tillstar.streaming.validate import file_stream, run_validation

CARD_HEADER = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]


def _x(spark: SparkSession, source: str) -> Extracts:
    return Extracts(spark, source)


def _star(spark: SparkSession, source: str) -> Star:
    return Star(_x(spark, source))


def _warehouse(spark: SparkSession, source: str, job: str) -> jobs.Warehouse:
    return jobs.Warehouse(warehouse_root(spark, source, job))


def _successful_records(spark: SparkSession, source: str) -> DataFrame:
    return store_records(_x(spark, source).store_responses())


# -- cleaned tables -------------------------------------------------------------


def clean_users(spark, source):
    """Valid user rows, cleaned and typed by the user contract."""
    return _star(spark, source).users()


def clean_cards(spark, source):
    """Valid card rows from the document pages, with card numbers reduced to digits."""
    return _star(spark, source).cards()


def clean_stores(spark, source):
    """Valid stores under the strict contract (a store without coordinates fails)."""
    return star.clean_stores(_x(spark, source).store_responses(), lenient=False)


def clean_stores_lenient(spark, source):
    """Valid stores under the lenient contract, which keeps stores without a location."""
    return _star(spark, source).stores()


def clean_products(spark, source):
    """Valid products of the CSV extract, with prices and gram weights parsed."""
    return _star(spark, source).products()


def clean_orders(spark, source):
    """Valid order rows projected to the order contract and typed."""
    return _star(spark, source).orders()


def clean_date_times(spark, source):
    """Valid sale-time entries (no clock or calendar check)."""
    return _star(spark, source).date_times()


def clean_date_times_strict(spark, source):
    """Valid sale-time entries whose clock time and calendar day are also real."""
    return star.clean_date_times(_x(spark, source).date_entries(), strict=True)


# -- reports --------------------------------------------------------------------


def stores_by_country(spark, source):
    """Number of stores per country code."""
    return reports.stores_by_country(_star(spark, source).stores())


def top_localities(spark, source):
    """The seven localities with the most stores."""
    return reports.top_localities(_star(spark, source).stores())


def top_sales_months(spark, source):
    """The six calendar months with the highest sales, all years pooled."""
    s = _star(spark, source)
    return reports.top_sales_months(s.orders(), s.products(), s.date_times())


def top_year_months(spark, source):
    """The ten (year, month) pairs with the highest sales."""
    s = _star(spark, source)
    return reports.top_year_months(s.orders(), s.products(), s.date_times())


def sales_by_channel(spark, source):
    """Sale count and units sold for web and offline stores."""
    s = _star(spark, source)
    return reports.sales_by_channel(s.orders(), s.stores())


def store_type_share(spark, source):
    """Sales per store type and its share of all sales."""
    s = _star(spark, source)
    return reports.store_type_share(s.orders(), s.products(), s.stores())


def staff_by_country(spark, source):
    """Total staff per country code."""
    return reports.staff_by_country(_star(spark, source).stores())


def country_store_type_sales(spark, source, country: str = "DE"):
    """Sales per store type in one country (Germany by default), lowest first."""
    s = _star(spark, source)
    return reports.country_store_type_sales(s.orders(), s.products(), s.stores(), country)


def sale_gap_by_year(spark, source):
    """The five years with the longest mean time between consecutive sales."""
    s = _star(spark, source)
    return reports.sale_gap_by_year(s.orders(), s.date_times())


def sale_gap_by_year_notebook(spark, source):
    """The same yearly gaps, written as 'HH hours, MM minutes, ...'."""
    s = _star(spark, source)
    return reports.sale_gap_by_year(s.orders(), s.date_times(), style="notebook")


# -- column rules ---------------------------------------------------------------


def strip_strings(spark, source):
    """User text fields with leading and trailing white space removed."""
    users = _x(spark, source).users()
    return users.select("index", *[text.strip(F.col(c)).alias(c) for c in USER_TEXT])


def normalize_dates(spark, source):
    """User birth and join dates parsed from free text."""
    users = _x(spark, source).users()
    return users.select(
        "index",
        dates.parse_date(F.col("date_of_birth")).alias("date_of_birth"),
        dates.parse_date(F.col("join_date")).alias("join_date"),
    )


def clean_phone(spark, source):
    """User phone numbers rewritten by the five ordered rules (lossy by design)."""
    users = _x(spark, source).users()
    return users.select("index", text.clean_phone(F.col("phone_number")).alias("phone_number"))


def clean_email(spark, source):
    """User e-mail addresses with doubled at-signs repaired, and whether each is valid."""
    users = _x(spark, source).users()
    repaired = text.repair_email(F.col("email_address"))
    return users.select(
        "index",
        text.normal_email(repaired).alias("email_address"),
        text.email_ok(repaired).alias("valid"),
    )


def repair_country_code(spark, source):
    """User country codes with GGB repaired for the United Kingdom, and whether each is valid."""
    users = _x(spark, source).users()
    code = text.repair_country_code(F.col("country_code"), F.col("country"))
    return users.select("index", code.alias("country_code"), text.length_is(code, 2).alias("valid"))


def clean_card_number(spark, source):
    """Card numbers of the card table reduced to their digits."""
    cards = _x(spark, source).cards()
    return cards.select(
        F.col("card_number").alias("card_number_raw"),
        text.digits_only(F.col("card_number")).alias("card_number"),
    )


def clean_staff_count(spark, source):
    """Staff counts of fetched stores read from the digits of their text."""
    rec = _successful_records(spark, source)
    count = F.when(is_text(rec, "staff_numbers"), numbers.staff_count(F.col("staff_numbers")))
    return rec.select("store_number", count.alias("staff_numbers"))


def parse_price(spark, source):
    """Product prices parsed from text with an optional pound sign."""
    p = product_cells(_x(spark, source).products())
    return p.select("unnamed_0", numbers.parse_price(F.col("product_price")).alias("product_price"))


def weight_to_grams(spark, source):
    """Product weights converted to grams by the unit rules."""
    p = product_cells(_x(spark, source).products())
    return p.select("unnamed_0", numbers.weight_to_grams(F.col("weight")).alias("weight"))


def weight_to_grams_multipack(spark, source):
    """Product weights in grams, multiplying multipack counts."""
    p = product_cells(_x(spark, source).products())
    return p.select("unnamed_0", numbers.weight_to_grams(F.col("weight"), multipack=True).alias("weight"))


def normalize_uuid(spark, source):
    """User UUIDs validated and brought to lower-case 8-4-4-4-12 form."""
    users = _x(spark, source).users()
    return users.select("index", uuids.normalize_uuid(F.col("user_uuid")).alias("user_uuid"))


def _weight_classes(spark, source, limits_in):
    p = product_cells(_x(spark, source).products())
    grams = numbers.weight_to_grams(F.col("weight"))
    return p.select("unnamed_0", grams.alias("weight")).withColumn(
        "weight_class", numbers.weight_class(F.col("weight"), limits_in)
    )


def weight_class(spark, source):
    """Weight class of each product, limits read in grams."""
    return _weight_classes(spark, source, "g")


def weight_class_kg(spark, source):
    """Weight class of each product, limits read in kilograms."""
    return _weight_classes(spark, source, "kg")


def merge_latitude(spark, source):
    """Store latitude, filled from the stray lat field where missing."""
    rec = _successful_records(spark, source)
    merged = F.coalesce(numbers.read_decimal(F.col("latitude")), numbers.read_decimal(F.col("lat")))
    return rec.select("store_number", merged.alias("latitude"))


def sentinel_to_null(spark, source):
    """Store location fields with N/A placeholders made null."""
    rec = _successful_records(spark, source)
    cols = ["address", "locality", "longitude", "latitude"]
    return rec.select("store_number", *[text.sentinel_to_null(F.col(c)).alias(c) for c in cols])


# -- checks -----------------------------------------------------------------------


def check_length(spark, source):
    """Name and country-code length checks of each user row."""
    users = _x(spark, source).users()
    code = text.repair_country_code(F.col("country_code"), F.col("country"))
    return users.select(
        "index",
        text.non_empty(text.strip(F.col("first_name"))).alias("first_name_ok"),
        text.non_empty(text.strip(F.col("last_name"))).alias("last_name_ok"),
        text.length_is(code, 2).alias("country_code_ok"),
    )


def check_range(spark, source):
    """Month, year and day range checks of each sale-time entry."""
    d = _x(spark, source).date_entries()
    return d.select(
        "label",
        numbers.in_range(numbers.read_integer(F.col("month")), 1, 12).alias("month_ok"),
        numbers.in_range(numbers.read_integer(F.col("year")), 1900, 2100).alias("year_ok"),
        numbers.in_range(numbers.read_integer(F.col("day")), 1, 31).alias("day_ok"),
    )


def check_enum(spark, source):
    """Time-period list check of each sale-time entry."""
    d = _x(spark, source).date_entries()
    return d.select("label", text.one_of(text.strip(F.col("time_period")), checks.TIME_PERIODS).alias("ok"))


def check_expiry(spark, source):
    """MM/YY expiry check of each card row."""
    cards = _x(spark, source).cards()
    return cards.select("expiry_date", checks.expiry_ok(F.col("expiry_date")).alias("ok"))


def check_ean(spark, source):
    """Digits-only EAN check of each product row."""
    p = product_cells(_x(spark, source).products())
    return p.select("unnamed_0", checks.ean_ok(F.col("EAN")).alias("ok"))


def _distinct_orders(spark, source) -> DataFrame:
    # Rows sharing level_0 are identical copies, so one per level_0 is exact.
    return _x(spark, source).orders().dropDuplicates(["level_0"])


def check_card_length(spark, source):
    """9-to-21-character card number check of each distinct order row."""
    o = _distinct_orders(spark, source)
    return o.select("level_0", checks.card_length_ok(F.col("card_number")).alias("ok"))


def check_quantity(spark, source):
    """Quantity check (null, or non-negative with two decimals) of each distinct order row."""
    o = _distinct_orders(spark, source)
    return o.select("level_0", numbers.quantity_ok(F.col("product_quantity")).alias("ok"))


def check_time_of_day(spark, source):
    """Clock time check of each sale-time entry (strict mode)."""
    d = _x(spark, source).date_entries()
    return d.select("label", dates.clock_time_ok(F.col("timestamp")).alias("ok"))


def check_calendar_day(spark, source):
    """Real calendar day check of each sale-time entry (strict mode)."""
    d = _x(spark, source).date_entries()
    return d.select(
        "label", dates.calendar_day_text_ok(F.col("year"), F.col("month"), F.col("day")).alias("ok")
    )


def coerce_required(spark, source):
    """Store index and coordinates read as numbers, with presence and readability flags."""
    rec = _successful_records(spark, source)
    index = numbers.read_integer(F.col("index"))
    lon = numbers.read_decimal(F.col("longitude"))
    lat = numbers.read_decimal(F.col("latitude"))
    return rec.select(
        "store_number",
        index.alias("index"),
        lon.alias("longitude"),
        lat.alias("latitude"),
        index.isNotNull().alias("index_ok"),
        (F.col("longitude").isNull() | lon.isNotNull()).alias("longitude_ok"),
        lat.isNotNull().alias("latitude_ok"),
    )


def validate_split(spark, source):
    """Each user row's side (valid or rejected) and its failing fields."""
    return V.validate_split(C.USERS, _x(spark, source).users(), key="index")


def contract_project(spark, source):
    """Order rows projected onto the order contract's fields, unchanged."""
    return C.ORDERS.project(_x(spark, source).orders())


def error_records(spark, source):
    """One record per failing field of each rejected user row."""
    users = _x(spark, source).users()
    annotated = C.USERS.annotate(users)
    return C.USERS.error_records(annotated, list(users.columns))


# -- sources and sinks ------------------------------------------------------------


def jdbc_scan(spark, source):
    """The legacy orders table read whole, as stored (here from its stored copy)."""
    return read_table(
        spark, f"{source.rstrip('/')}/orders_table.parquet", schema=RAW_SCHEMAS["orders_table"]
    )


def paged_table_scan(spark, source):
    """Card rows of every document page, aligned to the card header."""
    return union_page_tables(_x(spark, source).cards(), CARD_HEADER)


def rest_fanout_scan(spark, source):
    """Each store's fetch outcome (attempts, ok) and record, from the response log."""
    fetched = replay_responses(_x(spark, source).store_responses())
    rec = parse_store_records(fetched)
    keep = [F.when(F.col("ok"), F.col(k)).alias(k) for k in STORE_KEYS]
    return rec.select("store_number", "attempts", "ok", *keep)


def store_fetch_failures(spark, source):
    """Store ids whose requests all failed within three attempts."""
    fetched = replay_responses(_x(spark, source).store_responses())
    return fetched.where(~F.col("ok")).select("store_number", "attempts")


def duplicate_order_lines(spark, source):
    """Order rows delivered more than once (same ``level_0``) and how many copies arrived.

    The fact keeps every copy (no deduplication), so these rows count more
    than once in the reports; this lists them for tracing reloads.
    """
    orders = _x(spark, source).orders()
    return (
        orders.groupBy("level_0")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def json_table_scan(spark, source):
    """The sale-time document's entries, one row per label, every value as text."""
    entries = _x(spark, source).date_entries()
    return entries.select([F.col(c).cast("string").alias(c) for c in entries.columns])


def table_overwrite(spark, source):
    """Clean users written over dim_users and read back."""
    wh = _warehouse(spark, source, "table_overwrite")
    sinks.overwrite_table(clean_users(spark, source), wh.table("dim_users"))
    return spark.read.parquet(wh.table("dim_users"))


def quarantine_sink(spark, source):
    """Rejected raw user rows written to the reject folder as CSV and read back."""
    wh = _warehouse(spark, source, "quarantine_sink")
    users = _x(spark, source).users()
    annotated = C.USERS.annotate(users)
    sinks.write_quarantine(C.USERS.rejected_rows(annotated, list(users.columns)), wh.rejects("users"))
    return read_csv(spark, wh.rejects("users"), RAW_SCHEMAS["legacy_users"], missing=(), multi_line=True)


def process_dataset(spark, source):
    """Users validated, quarantined and loaded in one pass; returns both counts."""
    wh = _warehouse(spark, source, "process_dataset")
    counts = jobs.load_users(spark, _x(spark, source).users(), wh)
    return jobs.counts_frame(spark, [counts])


# -- load jobs --------------------------------------------------------------------


def load_users(spark, source):
    """Users job: read, validate, quarantine and load dim_users."""
    wh = _warehouse(spark, source, "load_users")
    raw = read_table(spark, f"{source.rstrip('/')}/legacy_users.parquet", schema=RAW_SCHEMAS["legacy_users"])
    jobs.load_users(spark, raw, wh)
    return spark.read.parquet(wh.table("dim_users"))


def load_cards(spark, source):
    """Cards job: gather page tables, validate and load dim_card_details."""
    wh = _warehouse(spark, source, "load_cards")
    jobs.load_cards(spark, paged_table_scan(spark, source), wh)
    return spark.read.parquet(wh.table("dim_card_details"))


def load_stores(spark, source):
    """Stores job: list fetch failures, validate and load dim_store_details."""
    wh = _warehouse(spark, source, "load_stores")
    jobs.load_stores(spark, _x(spark, source).store_responses(), wh)
    return spark.read.parquet(wh.table("dim_store_details"))


def load_date_times(spark, source):
    """Sale-time job: read entries, validate and load dim_date_times."""
    wh = _warehouse(spark, source, "load_date_times")
    jobs.load_date_times(spark, json_table_scan(spark, source), wh)
    return spark.read.parquet(wh.table("dim_date_times"))


def load_orders(spark, source):
    """Orders job: read the table whole, validate and load the fact table."""
    wh = _warehouse(spark, source, "load_orders")
    jobs.load_orders(spark, jdbc_scan(spark, source), wh)
    return spark.read.parquet(wh.table("orders_table"))


def _sources(spark, source) -> dict[str, DataFrame]:
    x = _x(spark, source)
    return {
        "users": x.users(),
        "cards": union_page_tables(x.cards(), CARD_HEADER),
        "store_responses": x.store_responses(),
        "products": product_cells(x.products()),
        "date_entries": x.date_entries(),
        "orders": x.orders(),
    }


def build_star(spark, source):
    """Whole load: six jobs, type conformance, key audits and views; counts per table."""
    wh = _warehouse(spark, source, "build_star")
    return jobs.build_star(spark, _sources(spark, source), wh)


# -- conformance and integrity ----------------------------------------------------


def max_lengths(spark, source):
    """Longest value of each text column of the store dimension."""
    stores = _star(spark, source).stores()
    cols = ["address", "lat", "locality", "store_code", "store_type", "country_code", "continent"]
    return conform.max_lengths(stores, cols)


def conform_types(spark, source):
    """Values of the clean order table that its warehouse types cannot hold, per column."""
    report, _ = conform.conform_types(spark, clean_orders(spark, source), conform.STAR_TARGETS["orders_table"])
    return report


def _star_tables(spark, source) -> dict[str, DataFrame]:
    s = _star(spark, source)
    return {
        "dim_users": s.users(),
        "dim_card_details": s.cards(),
        "dim_store_details": s.stores(),
        "dim_products": with_weight_class(s.products()),
        "dim_date_times": s.date_times(),
        "orders_table": s.orders(),
    }


def conform_star(spark, source):
    """Warehouse types of all six star tables applied and written; values that do not fit."""
    wh = _warehouse(spark, source, "conform_star")
    # Each source is validated once, to load its table; types are counted and cast on what was loaded.
    for name, table in _star_tables(spark, source).items():
        sinks.overwrite_table(table, wh.table(name))
    return jobs.conform_star(spark, wh, {name: spark.read.parquet(wh.table(name)) for name in jobs.STAR_TABLES})


def upload_star(spark, source, database: Database | None = None):
    """The conformed star uploaded to ``database`` (a folder by default) with its keys; one row for each key."""
    conform_star(spark, source)
    conformed = _warehouse(spark, source, "conform_star").conformed
    star_tables = {name: spark.read.parquet(conformed(name)) for name in jobs.STAR_TABLES}
    return upload.upload_star(spark, star_tables, database or FolderDatabase(_warehouse(spark, source, "upload_star")))


def primary_key_audit(spark, source):
    """Dimension keys that are null or repeated."""
    return jobs.audit_primary_keys(_star_tables(spark, source))


def foreign_key_audit(spark, source):
    """Fact keys with no match in their dimension."""
    return jobs.audit_foreign_keys(_star_tables(spark, source))


def card_key_mismatch(spark, source):
    """Fact card numbers that match no card, split by whether digits-only matching would."""
    s = _star(spark, source)
    return integrity.card_key_mismatch(s.orders(), s.cards())


def add_unknown_members(spark, source):
    """Stores plus placeholders for fact store codes they lack (opt-in repair)."""
    s = _star(spark, source)
    return integrity.add_unknown_members(s.stores(), s.orders())


def repair_star(spark, source):
    """The star rewritten with unique dimension keys and no unknown fact keys; what that took, for each dimension."""
    wh = _warehouse(spark, source, "repair_star")
    jobs.load_star(spark, _sources(spark, source), wh)
    return repair.repair_star(spark, {name: spark.read.parquet(wh.table(name)) for name in jobs.STAR_TABLES}, wh)


# -- counts -----------------------------------------------------------------------

_DATASETS = (
    ("users", C.USERS, lambda x: x.users()),
    ("cards", C.CARDS, lambda x: union_page_tables(x.cards(), CARD_HEADER)),
    ("stores", C.STORES_LENIENT, lambda x: store_records(x.store_responses())),
    ("products", C.PRODUCTS, lambda x: product_cells(x.products())),
    ("date_times", C.DATE_TIMES, lambda x: x.date_entries()),
    ("orders", C.ORDERS, lambda x: x.orders()),
)


def reconcile_counts(spark, source):
    """Per dataset: rows read, valid and rejected, and whether they balance."""
    x = _x(spark, source)
    parts = []
    for name, contract, raw in _DATASETS:
        a = contract.annotate(raw(x))
        parts.append(
            a.agg(
                F.lit(name).alias("dataset"),
                F.count(F.lit(1)).alias("input_rows"),
                F.count(F.when(F.col(V.VALID), 1)).alias("valid_rows"),
                F.count(F.when(~F.col(V.VALID), 1)).alias("rejected_rows"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn(
        "balanced", F.col("input_rows") == F.col("valid_rows") + F.col("rejected_rows")
    )


def reject_summary(spark, source):
    """Rejected rows per dataset and failing field."""
    x = _x(spark, source)
    parts = []
    for name, contract, raw in _DATASETS:
        a = contract.annotate(raw(x))
        counts = a.agg(*[F.count(F.when(~F.col(V.OK + f), 1)).alias(f) for f in contract.names])
        stacked = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("dataset"),
                            F.lit(f).alias("field"),
                            F.col(f"`{f}`").cast("long").alias("rejected_rows"),
                        )
                        for f in contract.names
                    ]
                )
            )
        )
        parts.append(stacked.where(F.col("rejected_rows") > 0))
    return reduce(DataFrame.unionByName, parts)


# -- streams ------------------------------------------------------------------------


def _stream_job(spark, source, job, contract, table):
    stream = file_stream(spark, source, RAW_SCHEMAS[table], pattern=f"{table}*.parquet")
    root = f"{warehouse_root(spark, source, job)}/{contract.fingerprint(stream)}"
    return run_validation(spark, stream, contract, f"{root}/sink", f"{root}/checkpoint")


def stream_clean_orders(spark, source):
    """Orders validated as a file stream; returns the valid sink after all input."""
    return _stream_job(spark, source, "stream_clean_orders", C.ORDERS, "orders_table")


def stream_clean_date_times(spark, source):
    """Sale-time entries validated as a file stream; returns the valid sink."""
    return _stream_job(spark, source, "stream_clean_date_times", C.DATE_TIMES, "date_details")


def stream_store_sales(spark, source):
    """Each store's sales total, kept while orders arrive as a file stream; returns the totals after all input."""
    stream = file_stream(spark, source, RAW_SCHEMAS["orders_table"], pattern="orders_table*.parquet")
    folder = f"{warehouse_root(spark, source, 'stream_store_sales')}/{C.ORDERS.fingerprint(stream)}"
    start_store_totals(stream, clean_products(spark, source), folder).awaitTermination()
    return store_totals(spark, folder)


# -- deliveries, the sales mart and what is read from it ---------------------------------


def merge_orders(spark, source):
    """The order extract merged into the fact, which holds each order line once."""
    raw = _x(spark, source).orders()
    wh = jobs.Warehouse(f"{warehouse_root(spark, source, 'merge_orders')}/{C.ORDER_LINES.fingerprint(raw)}")
    deliveries.merge_delivery(spark, raw, wh, "extract")
    return deliveries.read_fact(spark, wh)


def build_sales_mart(spark, source):
    """One wide row for each order line, written as a warehouse table, for analysts and exports."""
    wh, s = _warehouse(spark, source, "build_sales_mart"), _star(spark, source)
    found = mart.lookups(s.users(), s.cards(), s.stores(), s.products(), s.date_times())
    for key, values in found.items():
        # Joins with stored tables can be split where a key is held by very many lines.
        sinks.overwrite_table(values, wh.table(f"lookup_{key}"))
        found[key] = spark.read.schema(values.schema).parquet(wh.table(f"lookup_{key}"))
    sinks.overwrite_table(mart.sales_mart(merge_orders(spark, source), found), wh.table("sales_mart"))
    return spark.read.parquet(wh.table("sales_mart"))


def customer_sales(spark, source):
    """What each customer has bought and when, to find the best and the lapsed customers."""
    s = _star(spark, source)
    return mart.customer_sales(s.users(), deliveries.one_row_for_each_line(s.orders()), s.products(), s.date_times())


def store_review(spark, source):
    """Every store's sales, staff and nearest other store, to choose which to close."""
    s = _star(spark, source)
    return mart.store_review(s.stores(), deliveries.one_row_for_each_line(s.orders()), s.products(), s.date_times())


def related_products(spark, source, k=10):
    """For every product on sale, the ``k`` products that most of its customers also buy."""
    wh, s = _warehouse(spark, source, "related_products"), _star(spark, source)
    return related.related_products(spark, s.orders(), s.products(), wh, k)


def sales_trend(spark, source):
    """Sales of every month against the same month a year earlier."""
    s = _star(spark, source)
    return reports.sales_trend(s.orders(), s.products(), s.date_times())


def replay_product_rejects(spark, source, contract=C.PRODUCTS_AMENDED):
    """Products that were quarantined and pass the amended rules; they join dim_products."""
    wh = _warehouse(spark, source, "replay_product_rejects")
    replay = Replay(spark, contract, wh, "dim_products", RAW_SCHEMAS["products_csv"], with_weight_class)
    replay.resume()
    jobs.load_products(spark, product_cells(_x(spark, source).products()), wh)
    return replay.run()


def source_profile(spark, source):
    """Row, null, placeholder and distinct counts of every column of the six extracts, uncleaned."""
    x = _x(spark, source)
    return reduce(DataFrame.unionByName, [profile.profile_columns(x.read(name), name) for name in RAW_SCHEMAS])


# -- late entries and tables without rules of their own -------------------------------


def late_sale_entries(spark, source):
    """Sale-time entries stamped earlier than the entry before them, with how late they are."""
    path = f"{warehouse_root(spark, source, 'late_sale_entries')}/ordered"
    return late_entries(_x(spark, source).date_entries(), path)


PURCHASES = V.Contract("purchases", (
    V.Field("o_orderkey", "long", lambda r: V.Outcome(r["o_orderkey"], r["o_orderkey"].isNotNull()), "order key is required", "long"),
    V.Field("o_custkey", "long", lambda r: V.Outcome(r["o_custkey"], r["o_custkey"].isNotNull()), "customer key is required", "long"),
    V.Field("o_orderstatus", "string", lambda r: V.Outcome(s := text.strip(r["o_orderstatus"]), s.isin("O", "F", "P")), "status must be O, F or P"),
    V.Field("o_totalprice", "double", lambda r: V.Outcome(p := r["o_totalprice"].cast("double"), (p > 0) & (p < float("inf"))), "price must be above 0", "double"),
    V.Field("o_orderdate", "date", lambda r: V.Outcome(r["o_orderdate"].cast("date"), r["o_orderdate"].isNotNull()), "order date is required", "date"),
    V.Field(
        "o_orderpriority", "string",
        lambda r: V.Outcome(p := text.strip(r["o_orderpriority"]), p.isNotNull() & ~(
            (p == "4-NOT SPECIFIED") & F.coalesce(text.strip(r["o_orderstatus"]) == "O", F.lit(False)))),
        "open orders need a priority",
    ),
), row_id="o_orderkey")


def custom_contract(spark, source, table="orders", contract=PURCHASES):
    """Load any table by a contract of the caller's, and tell each row's side and failing fields."""
    raw = spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")
    wh = _warehouse(spark, source, "custom_contract")
    jobs.process_dataset(spark, contract, raw, wh, table, verdicts=True)
    return spark.read.parquet(wh.verdicts(contract.dataset))
