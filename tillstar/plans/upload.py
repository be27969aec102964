"""Uploading the star to a database and setting its keys there."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.jobs import FACT_LINKS, STAR_KEYS, Warehouse, audit_foreign_keys, audit_primary_keys
from tillstar.sources import sinks

FACT = "orders_table"
KEYS = "table_name string, key_type string, column_name string, referenced_table string, violating_rows long, added boolean"


class Database(Protocol):
    """Where the star goes."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of ``table``, with their warehouse types; keys on it are gone."""

    def add_key(self, table: str, column: str, referenced: str | None) -> None:
        """Make ``column`` the primary key of ``table``, or a foreign key to the same column of ``referenced``."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A PostgreSQL database, written by Spark's tasks in parallel. ``properties`` holds the login."""

    spark: SparkSession
    url: str
    properties: dict[str, str]

    def _execute(self, statement: str) -> None:
        jvm = self.spark._jvm
        login = jvm.java.util.Properties()
        for key, value in self.properties.items():
            login.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, login)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def replace(self, table: str, rows: DataFrame) -> None:
        sinks.overwrite_jdbc(rows, self.url, table, self.properties)
        types = {f.name: f.metadata["warehouse_type"] for f in rows.schema if "warehouse_type" in f.metadata}
        # A text column without any value has width 0, which no database knows.
        changes = [f'ALTER COLUMN "{c}" TYPE {t} USING "{c}"::{t}' for c, t in types.items() if t != "VARCHAR(0)"]
        if changes:
            self._execute(f'ALTER TABLE {table} {", ".join(changes)}')

    def add_key(self, table: str, column: str, referenced: str | None) -> None:
        key = f'FOREIGN KEY ("{column}") REFERENCES {referenced} ("{column}")' if referenced else f'PRIMARY KEY ("{column}")'
        self._execute(f"ALTER TABLE {table} ADD {key}")


@dataclass(frozen=True)
class FolderDatabase:
    """A folder of tables, for exports and trial runs: keys are checked by the upload but not enforced later."""

    warehouse: Warehouse

    def replace(self, table: str, rows: DataFrame) -> None:
        sinks.overwrite_table(rows, self.warehouse.table(table))

    def add_key(self, table: str, column: str, referenced: str | None) -> None:
        pass


def upload_star(spark: SparkSession, star: dict[str, DataFrame], database: Database) -> DataFrame:
    """Replace the six tables in ``database`` and set every key that holds; returns one row for each key.

    A table that can't be uploaded fails the job. A key that doesn't hold is
    reported with the rows that break it, and the tables stay loaded. A foreign
    key also needs the primary key that it refers to.
    """
    # The fact goes first: with it go the foreign keys that would hold on to the dimensions.
    for table in sorted(star, key=lambda name: name != FACT):
        database.replace(table, star[table])
    # At most one number for each key comes here.
    repeated = dict(audit_primary_keys(star).groupBy("table_name").agg(F.sum("rows")).collect())
    unmatched = dict(audit_foreign_keys(star).groupBy("fact_column").agg(F.sum("fact_rows")).collect())
    keys = [(table, "PRIMARY KEY", column, None, repeated.get(table, 0)) for table, column in STAR_KEYS.items()]
    keys += [(FACT, "FOREIGN KEY", column, dimension, unmatched.get(column, 0)) for column, dimension in FACT_LINKS]
    found = []
    for table, kind, column, referenced, broken in keys:
        added = broken == 0 and not repeated.get(referenced, 0)
        if added:
            database.add_key(table, column, referenced)
        found.append((table, kind, column, referenced, broken, added))
    return spark.createDataFrame(found, KEYS)
