"""Warehouse column types: profile widths, count values that do not fit,
and cast.

One aggregation per table measures every column at once (longest text,
values out of range, fractions, malformed UUIDs), so profiling costs a
single scan however many columns there are. Only columns whose values all
fit are cast; the others keep their type and are reported, so a cast
never silently truncates, rounds or nulls data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.uuids import normalize_uuid, uuid_ok

SMALLINT_RANGE = (-32768, 32767)


def max_lengths(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Longest value (in characters) of each text column; 0 when all are null."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    stats = df.agg(
        *[F.coalesce(F.max(F.length(F.col(f"`{c}`"))), F.lit(0)).cast("int").alias(c) for c in cols]
    )
    return stats.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("max_length")) for c in cols])
        )
    )


@dataclass(frozen=True)
class Target:
    """Warehouse type of one column: UUID, DATE, FLOAT, SMALLINT, VARCHAR(n) or VARCHAR(max)."""

    column: str
    kind: str
    width: int | None = None

    def label(self, longest: int | None) -> str:
        if self.kind == "VARCHAR":
            return f"VARCHAR({self.width if self.width is not None else longest})"
        return self.kind

    def failed(self, c: Column, dtype: T.DataType) -> Column:
        """True for a non-null value of type ``dtype`` the target cannot hold exactly."""
        if self.kind == "VARCHAR":
            bad = F.lit(False) if self.width is None else F.length(c) > self.width
        elif self.kind == "UUID":
            bad = ~uuid_ok(c.cast("string"))
        elif self.kind == "SMALLINT":
            d = c.cast("double")
            bad = (d < SMALLINT_RANGE[0]) | (d > SMALLINT_RANGE[1]) | (d != F.floor(d)) | F.isnan(d)
        elif self.kind == "FLOAT":
            numeric = isinstance(dtype, T.NumericType)
            bad = F.lit(False) if numeric else c.cast("string").try_cast("double").isNull()
        elif self.kind == "DATE":
            is_date = isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))
            bad = F.lit(False) if is_date else c.cast("string").try_cast("date").isNull()
        else:
            raise ValueError(f"unknown warehouse type {self.kind}")
        return c.isNotNull() & F.coalesce(bad, F.lit(True))

    def cast(self, c: Column, longest: int | None) -> Column:
        label = self.label(longest)
        meta = {"warehouse_type": label}
        if self.kind == "UUID":
            out = normalize_uuid(c.cast("string"))
        elif self.kind == "SMALLINT":
            out = c.cast("short")
        elif self.kind == "FLOAT":
            out = c.cast("double")
        elif self.kind == "DATE":
            out = c.cast("date")
        else:
            out = c.cast("string")
        return out.alias(self.column, metadata=meta)


def varchar(column: str, width: int | None = None) -> Target:
    return Target(column, "VARCHAR", width)


def target(column: str, kind: str) -> Target:
    return Target(column, kind)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("target_type", T.StringType(), False),
        T.StructField("failed", T.LongType(), False),
    ]
)


def conform_types(spark: SparkSession, df: DataFrame, targets: list[Target]) -> tuple[DataFrame, DataFrame]:
    """Report of values each target cannot hold, and ``df`` cast where nothing fails.

    The report has one row per target column (``column_name``,
    ``target_type``, ``failed``); nulls never fail. Columns with failures
    keep their current type.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for t in targets:
        c = F.col(f"`{t.column}`")
        aggs.append(F.sum(t.failed(c, types[t.column]).cast("long")).alias(f"f_{t.column}"))
        aggs.append(F.coalesce(F.max(F.length(c.cast("string"))), F.lit(0)).alias(f"w_{t.column}"))
    stats = df.agg(*aggs).first()
    rows, casts = [], {}
    for t in targets:
        failed = int(stats[f"f_{t.column}"] or 0)
        longest = int(stats[f"w_{t.column}"] or 0)
        rows.append((t.column, t.label(longest), failed))
        if failed == 0:
            casts[t.column] = t.cast(F.col(f"`{t.column}`"), longest)
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    conformed = df.select([casts.get(c, F.col(f"`{c}`")) for c in df.columns])
    return report, conformed


# Warehouse types of the six star tables.
STAR_TARGETS: dict[str, list[Target]] = {
    "orders_table": [
        target("date_uuid", "UUID"), target("user_uuid", "UUID"), varchar("card_number"),
        varchar("store_code"), varchar("product_code"), target("product_quantity", "SMALLINT"),
    ],
    "dim_users": [
        varchar("first_name", 255), varchar("last_name", 255), target("date_of_birth", "DATE"),
        varchar("country_code"), target("join_date", "DATE"), target("user_uuid", "UUID"),
    ],
    "dim_store_details": [
        target("longitude", "FLOAT"), varchar("locality", 255), varchar("store_code"),
        target("staff_numbers", "SMALLINT"), target("opening_date", "DATE"),
        varchar("store_type", 255), target("latitude", "FLOAT"), varchar("country_code", 10),
        varchar("continent", 255),
    ],
    "dim_products": [
        varchar("product_name", 255), target("product_price", "FLOAT"), target("weight", "FLOAT"),
        varchar("category", 255), target("date_added", "DATE"), target("uuid", "UUID"),
        varchar("removed", 20), varchar("product_code"), varchar("weight_class", 20),
    ],
    "dim_date_times": [
        varchar("month", 50), varchar("year", 50), varchar("day", 50),
        varchar("time_period", 50), target("date_uuid", "UUID"),
    ],
    "dim_card_details": [
        varchar("card_number"), varchar("expiry_date", 7), target("date_payment_confirmed", "DATE"),
    ],
}
