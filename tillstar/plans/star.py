"""Clean star tables from raw extracts, as lazy DataFrames.

Each function is a map-only projection of its raw extract (the store
dimension adds one small grouped step to pick each store's response), so
reports built on them push filters and column pruning down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import weight_class
from tillstar.functions.text import MISSING_TOKENS, missing_to_null
from tillstar.operators import contracts as C
from tillstar.operators.validate import Contract
from tillstar.sources.rest import latest_successful, parse_store_records


def valid(contract: Contract, raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that pass ``contract``, cleaned and typed."""
    return contract.valid_rows(contract.annotate(raw))


def store_records(responses: DataFrame) -> DataFrame:
    """One parsed record per store: the body of its highest successful attempt."""
    return parse_store_records(latest_successful(responses))


_CELLS: dict[tuple, list] = {}


def product_cells(products: DataFrame) -> DataFrame:
    """Product rows as the CSV source yields them: missing-value tokens are null."""
    key = tuple(products.dtypes)
    if key not in _CELLS:
        _CELLS[key] = [
            (missing_to_null(F.col(f"`{c}`"), MISSING_TOKENS) if t == "string" else F.col(f"`{c}`")).alias(c)
            for c, t in products.dtypes
        ]
    return products.select(_CELLS[key])


def clean_users(users: DataFrame) -> DataFrame:
    return valid(C.USERS, users)


def clean_cards(cards: DataFrame) -> DataFrame:
    return valid(C.CARDS, cards)


def clean_stores(responses: DataFrame, lenient: bool = False) -> DataFrame:
    contract = C.STORES_LENIENT if lenient else C.STORES
    return valid(contract, store_records(responses))


def clean_products(products: DataFrame) -> DataFrame:
    """Valid products of a CSV-shaped extract (tokens such as ``NULL`` are missing)."""
    return valid(C.PRODUCTS, product_cells(products))


def with_weight_class(products: DataFrame, limits_in: str = "g") -> DataFrame:
    return products.withColumn("weight_class", weight_class(F.col("weight"), limits_in))


def clean_orders(orders: DataFrame) -> DataFrame:
    return valid(C.ORDERS, orders)


def clean_date_times(entries: DataFrame, strict: bool = False) -> DataFrame:
    return valid(C.DATE_TIMES_STRICT if strict else C.DATE_TIMES, entries)


class Star:
    """The cleaned star of one set of extracts: one fact and five dimensions."""

    def __init__(self, extracts):
        self.extracts = extracts

    def users(self) -> DataFrame:
        return clean_users(self.extracts.users())

    def cards(self) -> DataFrame:
        return clean_cards(self.extracts.cards())

    def stores(self) -> DataFrame:
        return clean_stores(self.extracts.store_responses(), lenient=True)

    def products(self) -> DataFrame:
        return clean_products(self.extracts.products())

    def date_times(self) -> DataFrame:
        return clean_date_times(self.extracts.date_entries())

    def orders(self) -> DataFrame:
        return clean_orders(self.extracts.orders())
