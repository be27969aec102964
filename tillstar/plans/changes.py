"""Changes to stored tables that survive a stop at any point.

A change is first written whole to a folder of its own, then put in place. Putting
it in place only overwrites, so it can be repeated. Two numbers tell how far the
last change got: one that is ready but not done is put in place again
before anything else happens. No input is needed for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources import sinks


def read_if_any(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or no rows if nothing has been written there yet."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
    return spark.read.schema(schema).parquet(path) if there else spark.createDataFrame([], schema)


class Change:
    """Changes one after another, staged in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, put_in_place: Callable[[str], None]):
        self.spark, self.folder, self.put_in_place = spark, folder, put_in_place

    def _number(self, step: str) -> int:
        numbers = read_if_any(self.spark, f"{self.folder}/{step}", "number long")
        return numbers.agg(F.max("number")).first()[0] or 0

    def _reached(self, step: str, number: int) -> None:
        sinks.write_records(self.spark.range(1).select(F.lit(number).cast("long").alias("number")), f"{self.folder}/{step}")

    def finish(self) -> None:
        """Put the last change in place if that was begun or is still to be done."""
        ready = self._number("ready")
        if ready > self._number("done"):
            self.put_in_place(f"{self.folder}/staged")
            self._reached("done", ready)

    def make(self, stage: Callable[[str], None]) -> None:
        """Finish the last change, then write this one with ``stage`` and put it in place."""
        self.finish()
        number = max(self._number("ready"), self._number("done")) + 1
        stage(f"{self.folder}/staged")
        self._reached("ready", number)
        self.finish()
