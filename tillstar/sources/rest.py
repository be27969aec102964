"""Store records from a REST endpoint that serves one JSON object per store.

Two ways to obtain the same records:

* :func:`fetch_records` calls the endpoint live. Store ids are a
  ``spark.range`` spread over ``partitions`` tasks, and each task fetches its
  ids through a caller-supplied ``transport`` with up to three attempts,
  ``delay`` seconds apart. The partition count caps concurrent requests.
  A store whose attempts all fail comes back as an error row; it never
  fails the job.
* :func:`replay_responses` rebuilds the outcome from a recorded response log
  (one row per request: store id, attempt, status, body) with a single
  grouped aggregation, so an archived crawl can be reprocessed at any scale.

:func:`parse_store_records` turns the JSON bodies into text columns.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_KEYS = (
    "index", "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
    "opening_date", "store_type", "latitude", "country_code", "continent",
)
#: Keys whose values count only if they were sent as text.
TEXT_KEYS = ("locality", "staff_numbers")
BODY_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in STORE_KEYS])

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("store_number", T.LongType(), False),
        T.StructField("attempts", T.IntegerType(), False),
        T.StructField("ok", T.BooleanType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# A transport takes a store id and returns (HTTP status, body text).
Transport = Callable[[int], tuple[int, str]]


def count_records(count_transport: Callable[[], dict], key: str = "number_stores") -> int:
    """Number of stores the endpoint reports; 0 when the key is absent."""
    return int(count_transport().get(key, 0))


def fetch_records(
    spark: SparkSession,
    n: int,
    transport: Transport,
    attempts: int = 3,
    delay: float = 2.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch ids ``0..n-1`` with retries; one row per id, failures included."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for store in batch["id"].tolist():
                status, body, made = None, None, 0
                for attempt in range(1, attempts + 1):
                    made = attempt
                    try:
                        status, body = transport(int(store))
                    except Exception as exc:  # a transport error counts as a failed attempt
                        status, body = None, repr(exc)
                    if status == 200:
                        break
                    if attempt < attempts:
                        time.sleep(delay)
                ok = status == 200
                rows.append((int(store), made, ok, status, body if ok else None))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields]).astype(
                {"status": "Int32", "attempts": "int32"}
            )

    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    return ids.mapInPandas(fetch, FETCH_SCHEMA)


def replay_responses(responses: DataFrame, attempts: int = 3) -> DataFrame:
    """Outcome of fetching each recorded store with up to ``attempts`` tries.

    Requests stop at the first status 200; a store without one within the
    limit counts ``attempts`` attempts and is not ok. One grouped
    aggregation (combined map-side) does the whole replay; identical
    copies of a request row do not matter.
    """
    success = F.when(
        (F.col("status") == 200) & F.col("attempt").between(1, attempts), F.col("attempt")
    )
    per_store = responses.groupBy("store_number").agg(
        F.min(success).alias("ok_attempt"),
        F.min_by("body", success).alias("body"),
    )
    return per_store.select(
        "store_number",
        F.coalesce(F.col("ok_attempt"), F.lit(attempts)).cast("int").alias("attempts"),
        F.col("ok_attempt").isNotNull().alias("ok"),
        F.when(F.col("ok_attempt").isNotNull(), F.lit(200)).cast("int").alias("status"),
        F.col("body"),
    )


def latest_successful(responses: DataFrame) -> DataFrame:
    """Per store, the status 200 body of its highest attempt; stores without one drop out."""
    return (
        responses.where(F.col("status") == 200)
        .groupBy("store_number")
        .agg(F.max_by("body", "attempt").alias("body"))
    )


def parse_store_records(df: DataFrame, body: str = "body") -> DataFrame:
    """Body keys as text columns (JSON null and missing keys as null), plus ``present_keys`` and ``other_keys``.

    Numbers keep their JSON text (``3``), so every value stays exactly as
    sent; the contracts decide what is readable. ``other_keys`` names those of
    ``TEXT_KEYS`` whose value was sent as something else than text.
    """
    parsed = F.from_json(F.col(body), BODY_SCHEMA)
    keys = F.json_object_keys(F.col(body))
    sent = {k: F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col(body)), f"$.{k}", "variant")) for k in TEXT_KEYS}
    other = F.array_compact(F.array(*[F.when(~kind.isin("STRING", "VOID"), F.lit(k)) for k, kind in sent.items()]))
    others = [c for c in df.columns if c != body]
    return df.select(
        *others,
        *[parsed.getField(k).alias(k) for k in STORE_KEYS],
        F.coalesce(keys, F.array().cast("array<string>")).alias("present_keys"),
        other.alias("other_keys"),
    )


def is_text(row: Mapping[str, Column], key: str) -> Column:
    """Whether one of ``TEXT_KEYS`` was sent as text or null; ``row`` is a parsed record."""
    return ~F.array_contains(row["other_keys"], key)
