"""Validating quarantined rows again after the rules were amended."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillstar.operators.validate import Contract
from tillstar.plans.changes import Change
from tillstar.plans.jobs import Warehouse, process_dataset
from tillstar.sources import sinks
from tillstar.sources.delimited import read_csv


@dataclass(frozen=True)
class Replay:
    """The rejects of one dataset under amended rules; ``finish`` adds derived columns as when the table was loaded.

    The passing rows join ``table``; the others stay in quarantine, with new error
    records. The three tables change together, so a row is never in two places
    or in none after a stop, and a second replay adds nothing.
    """

    spark: SparkSession
    contract: Contract
    warehouse: Warehouse
    table: str
    raw_schema: T.StructType
    finish: Callable[[DataFrame], DataFrame] | None = None

    def _quarantined(self, warehouse: Warehouse) -> DataFrame:
        return read_csv(self.spark, warehouse.rejects(self.contract.dataset), self.raw_schema, missing=(), multi_line=True)

    def _put_in_place(self, staged: str) -> None:
        own, read, dataset = Warehouse(staged), self.spark.read.parquet, self.contract.dataset
        sinks.overwrite_table(read(own.conformed(self.table)), self.warehouse.table(self.table))
        sinks.write_quarantine(self._quarantined(own), self.warehouse.rejects(dataset))
        sinks.write_records(read(own.errors(dataset)), self.warehouse.errors(dataset))

    def _stage(self, staged: str) -> None:
        own, read = Warehouse(staged), self.spark.read.parquet
        process_dataset(self.spark, self.contract, self._quarantined(self.warehouse), own, self.table, self.finish)
        loaded = read(self.warehouse.table(self.table)).unionByName(read(own.table(self.table)))
        sinks.overwrite_table(loaded, own.conformed(self.table))

    def _change(self) -> Change:
        return Change(self.spark, f"{self.warehouse.root}/replay", self._put_in_place)

    def resume(self) -> None:
        """Complete a replay that was stopped. Call this before loading the dataset anew."""
        self._change().finish()

    def run(self) -> DataFrame:
        """Load what passes now; returns these rows."""
        self._change().make(self._stage)
        return self.spark.read.parquet(Warehouse(f"{self.warehouse.root}/replay/staged").table(self.table))
