"""Validate rows that arrive as a stream of files, with exactly-once sinks.

Validation is stateless (each row is judged on its own), so a stream needs
no watermark and no state store: late rows are processed like any other
and never dropped. Each micro-batch is annotated once, then its valid rows
and its raw rejects are written to ``<sink>/valid/batch_id=N`` and
``<sink>/rejected/batch_id=N`` in overwrite mode. The checkpoint records
which files each batch took; when a stopped query restarts, an unfinished
batch is replayed with the same batch id and the same files, and its
folders are overwritten, so every input row lands exactly once whatever
the batching and however often the query stops.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.validate import Contract


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Files of ``folder`` that match ``pattern``, as a stream in arrival order.

    A match may also be a folder of files, as Spark writes tables. Each
    micro-batch takes all files that have arrived unless ``files_per_batch``
    limits it.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{folder.rstrip('/')}/{pattern}")


def start_validation(
    stream: DataFrame,
    contract: Contract,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that splits each micro-batch into valid rows and raw rejects."""
    raw_columns = list(stream.columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        annotated = contract.annotate(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            contract.valid_rows(annotated).write.mode("overwrite").parquet(
                f"{sink}/valid/batch_id={batch_id}"
            )
            contract.rejected_rows(annotated, raw_columns).write.mode("overwrite").parquet(
                f"{sink}/rejected/batch_id={batch_id}"
            )
        finally:
            annotated.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sink(spark: SparkSession, sink: str, side: str, schema: T.StructType) -> DataFrame:
    """All rows written to one side of a validation sink so far (``schema`` is not changed)."""
    path = f"{sink}/{side}"
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        df = spark.read.schema(with_batch).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing has been written to this side yet.
        return spark.createDataFrame([], schema)
    return df.select([F.col(f"`{f.name}`") for f in schema.fields])


def run_validation(
    spark: SparkSession,
    stream: DataFrame,
    contract: Contract,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Process everything available now, then return the valid rows in the sink."""
    query = start_validation(stream, contract, sink, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_sink(spark, sink, "valid", contract.schema)
