"""Load jobs: validate a dataset, quarantine its rejects, load the star.

:func:`process_dataset` reads the raw input once. The annotated rows
(raw values, cleaned values, per-field flags) are written once to a
staging table partitioned by verdict, and the row counts are observed on
that same write. The star table, the quarantined raw rows and the error
records are then projections of the staged partitions, so no source is
read twice, lineage is cut at a durable table, and a lost executor only
costs the tasks it ran. Every output is written in ``overwrite`` mode: a
rerun, also after a stop part-way, replaces partial output whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators import contracts as C
from tillstar.operators.conform import STAR_TARGETS, conform_types
from tillstar.operators.integrity import foreign_key_audit, primary_key_audit
from tillstar.operators.validate import VALID, VALUE, Contract
from tillstar.plans.star import store_records, with_weight_class
from tillstar.sources import sinks
from tillstar.sources.rest import replay_responses

SIDE = "tillstar_side"
KEY = "tillstar_key"


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one load: star tables, conformed tables, rejects, errors, audits."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def conformed(self, name: str) -> str:
        return f"{self.root}/warehouse/{name}"

    def repaired(self, name: str) -> str:
        return f"{self.root}/repaired/{name}"

    def rejects(self, dataset: str) -> str:
        return f"{self.root}/rejects/{dataset}"

    def errors(self, dataset: str) -> str:
        return f"{self.root}/errors/{dataset}"

    def verdicts(self, dataset: str) -> str:
        return f"{self.root}/verdicts/{dataset}"

    def staging(self, dataset: str) -> str:
        return f"{self.root}/staging/{dataset}"

    def audit(self, name: str) -> str:
        return f"{self.root}/audits/{name}"


@dataclass(frozen=True)
class DatasetCounts:
    dataset: str
    table: str
    input_rows: int
    valid_rows: int
    rejected_rows: int


def process_dataset(
    spark: SparkSession,
    contract: Contract,
    raw: DataFrame,
    warehouse: Warehouse,
    table: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    verdicts: bool = False,
) -> DatasetCounts:
    """Validate ``raw``, load its valid rows into ``table`` and quarantine the rest.

    ``finish`` may add derived columns to the valid rows before loading. With
    ``verdicts``, each row's key, side and failing fields are written too.
    Returns the counts observed on the single pass over the input.
    """
    dataset = contract.dataset
    raw_columns = list(raw.columns)
    annotated = contract.annotate(raw)
    seen = Observation(f"{dataset}_{table}_counts")
    # A folder of this run's own, so that it may be deleted after the load.
    staged_path = f"{warehouse.staging(dataset)}/{uuid.uuid4().hex}"
    # Raw values are only needed of rejected rows, cleaned ones only of valid rows.
    kept = [
        F.when(F.col(VALID) == f.name.startswith(VALUE), F.col(f"`{f.name}`")).alias(f.name)
        if f.name in raw_columns or f.name.startswith(VALUE) else F.col(f.name)
        for f in annotated.schema
    ]
    if verdicts:
        kept.append(contract.row_key(raw_columns).alias(KEY))
    staged_schema = annotated.select(*kept).schema.add(SIDE, "string")
    (
        annotated.observe(
            seen,
            F.count(F.lit(1)).alias("input_rows"),
            F.sum(F.col(VALID).cast("long")).alias("valid_rows"),
        )
        .select(*kept, F.when(F.col(VALID), F.lit("valid")).otherwise(F.lit("rejected")).alias(SIDE))
        .write.mode("overwrite")
        .options(**sinks.COMPACT)
        .partitionBy(SIDE)
        .parquet(staged_path)
    )
    counts = seen.get
    staged = spark.read.schema(staged_schema).parquet(staged_path)
    valid = contract.valid_rows(staged.where(F.col(SIDE) == "valid"))
    if finish is not None:
        valid = finish(valid)
    sinks.overwrite_table(valid, warehouse.table(table))
    rejected_part = staged.where(F.col(SIDE) == "rejected")
    sinks.write_quarantine(contract.rejected_rows(rejected_part, raw_columns), warehouse.rejects(dataset))
    sinks.write_records(contract.error_records(rejected_part, raw_columns), warehouse.errors(dataset))
    if verdicts:
        key = F.col(KEY).alias(contract.key_name(raw_columns))
        told = staged.select(key, F.col(SIDE).alias("side"), contract.failed_fields().alias("failed_fields"))
        sinks.write_records(told, warehouse.verdicts(dataset))
    sinks.delete_own(spark, staged_path)
    input_rows = int(counts.get("input_rows") or 0)
    valid_rows = int(counts.get("valid_rows") or 0)
    return DatasetCounts(dataset, table, input_rows, valid_rows, input_rows - valid_rows)


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("valid_rows", T.LongType(), False),
        T.StructField("rejected_rows", T.LongType(), False),
    ]
)


def counts_frame(spark: SparkSession, counts: list[DatasetCounts]) -> DataFrame:
    return spark.createDataFrame([(c.dataset, c.valid_rows, c.rejected_rows) for c in counts], COUNTS_SCHEMA)


# -- the six load jobs ----------------------------------------------------------


def load_users(spark: SparkSession, users: DataFrame, warehouse: Warehouse) -> DatasetCounts:
    return process_dataset(spark, C.USERS, users, warehouse, "dim_users")


def load_cards(spark: SparkSession, page_rows: DataFrame, warehouse: Warehouse) -> DatasetCounts:
    return process_dataset(spark, C.CARDS, page_rows, warehouse, "dim_card_details")


def load_stores(spark: SparkSession, responses: DataFrame, warehouse: Warehouse) -> DatasetCounts:
    """Stores: list fetch failures, then validate each store's latest successful record.

    ``responses`` is a log of requests, or the result of a live fetch.
    """
    if "attempt" not in responses.columns:
        responses = responses.withColumnRenamed("attempts", "attempt")
    failures = replay_responses(responses).where(~F.col("ok")).select("store_number", "attempts")
    sinks.write_records(failures, warehouse.audit("store_fetch_failures"))
    return process_dataset(spark, C.STORES_LENIENT, store_records(responses), warehouse, "dim_store_details")


def load_products(spark: SparkSession, products: DataFrame, warehouse: Warehouse) -> DatasetCounts:
    return process_dataset(spark, C.PRODUCTS, products, warehouse, "dim_products", finish=with_weight_class)


def load_date_times(spark: SparkSession, entries: DataFrame, warehouse: Warehouse, strict: bool = False) -> DatasetCounts:
    contract = C.DATE_TIMES_STRICT if strict else C.DATE_TIMES
    return process_dataset(spark, contract, entries, warehouse, "dim_date_times")


def load_orders(spark: SparkSession, orders: DataFrame, warehouse: Warehouse) -> DatasetCounts:
    return process_dataset(spark, C.ORDERS, orders, warehouse, "orders_table")


STAR_TABLES = (
    "dim_users", "dim_card_details", "dim_store_details", "dim_products", "dim_date_times", "orders_table",
)
STAR_KEYS = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}
FACT_LINKS = (
    ("date_uuid", "dim_date_times"),
    ("user_uuid", "dim_users"),
    ("card_number", "dim_card_details"),
    ("store_code", "dim_store_details"),
    ("product_code", "dim_products"),
)


def conform_star(spark: SparkSession, warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Cast each star table to its warehouse types and write it; report what does not fit."""
    reports = []
    for name, df in tables.items():
        report, conformed = conform_types(spark, df, STAR_TARGETS[name])
        sinks.overwrite_table(conformed, warehouse.conformed(name))
        reports.append(report.select(F.lit(name).alias("table_name"), "*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def audit_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Null and repeated keys of the five dimensions."""
    return primary_key_audit([(name, key, star[name]) for name, key in STAR_KEYS.items()])


def audit_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Keys of the fact that its dimensions lack."""
    links = [(col, dim, star[dim], STAR_KEYS[dim]) for col, dim in FACT_LINKS]
    return foreign_key_audit(star["orders_table"], links)


BUILD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("input_rows", T.LongType(), False),
        T.StructField("loaded_rows", T.LongType(), False),
        T.StructField("rejected_rows", T.LongType(), False),
    ]
)


def load_star(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse) -> list[DatasetCounts]:
    """Validate and load all six datasets; see :func:`build_star` for ``sources``."""
    return [
        load_users(spark, sources["users"], warehouse),
        load_cards(spark, sources["cards"], warehouse),
        load_stores(spark, sources["store_responses"], warehouse),
        load_products(spark, sources["products"], warehouse),
        load_date_times(spark, sources["date_entries"], warehouse),
        load_orders(spark, sources["orders"], warehouse),
    ]


def build_star(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Whole load: six datasets validated and loaded, types conformed, keys audited.

    ``sources`` maps ``users``, ``cards`` (page rows), ``store_responses``,
    ``products`` (CSV cells), ``date_entries`` and ``orders`` to raw frames.
    Audit findings are written, not fatal. The conformed tables are
    registered as temporary views for ad-hoc SQL. Returns one row per star
    table with its input, loaded and rejected row counts.
    """
    counts = load_star(spark, sources, warehouse)
    loaded = {name: spark.read.parquet(warehouse.table(name)) for name in STAR_TABLES}
    report = conform_star(spark, warehouse, loaded)
    sinks.write_records(report, warehouse.audit("conform_report"))
    sinks.write_records(audit_primary_keys(loaded), warehouse.audit("primary_keys"))
    sinks.write_records(audit_foreign_keys(loaded), warehouse.audit("foreign_keys"))
    for name in STAR_TABLES:
        spark.read.parquet(warehouse.conformed(name)).createOrReplaceTempView(name)
    rows = [(c.table, c.input_rows, c.valid_rows, c.rejected_rows) for c in counts]
    return spark.createDataFrame(rows, BUILD_SCHEMA)
