"""Declared schemas of the six raw retail extracts, and a reader for a folder
holding them as Parquet tables (one ``<name>.parquet`` per extract).

Every raw text column is read as a string; nothing is inferred. Reading
with the declared schema makes a drifted source fail at the scan instead
of producing silently different types later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


USER_TEXT = (
    "first_name", "last_name", "date_of_birth", "company", "email_address",
    "address", "country", "country_code", "phone_number", "join_date", "user_uuid",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "legacy_users": _schema(("index", _L), *[(c, _S) for c in USER_TEXT]),
    "card_details": _schema(
        ("card_number", _S), ("expiry_date", _S), ("card_provider", _S),
        ("date_payment_confirmed", _S), ("page", _L),
    ),
    "store_responses": _schema(
        ("store_number", _L), ("attempt", T.IntegerType()), ("status", T.IntegerType()),
        ("fetched_at", T.TimestampNTZType()), ("body", _S),
    ),
    "products_csv": _schema(
        ("unnamed_0", _L), ("product_name", _S), ("product_price", _S), ("weight", _S),
        ("category", _S), ("EAN", _S), ("date_added", _S), ("uuid", _S), ("removed", _S),
        ("product_code", _S),
    ),
    "date_details": _schema(
        ("label", _S), ("timestamp", _S), ("month", _S), ("year", _S), ("day", _S),
        ("time_period", _S), ("date_uuid", _S),
    ),
    "orders_table": _schema(
        ("level_0", _L), ("index", _L), ("date_uuid", _S), ("first_name", _S),
        ("last_name", _S), ("user_uuid", _S), ("card_number", _S), ("store_code", _S),
        ("product_code", _S), ("column_1", _S), ("product_quantity", T.DoubleType()),
    ),
}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read extract ``name`` from ``folder/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Extracts:
    """The six raw extracts of one load, read lazily from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name)

    def users(self) -> DataFrame:
        return self.read("legacy_users")

    def cards(self) -> DataFrame:
        return self.read("card_details")

    def store_responses(self) -> DataFrame:
        return self.read("store_responses")

    def products(self) -> DataFrame:
        return self.read("products_csv")

    def date_entries(self) -> DataFrame:
        return self.read("date_details")

    def orders(self) -> DataFrame:
        return self.read("orders_table")
