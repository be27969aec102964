"""Labelled samples for the models of this package.

A fifth of all documents, by the checksum of their ids, is held out from
training. Of the others, the first ``SAMPLE_ROWS`` labelled texts by a hash of
their ids are taken whole, up to the one with which they reach ``SAMPLE_CHARS``
characters together; that bounds what reaches the driver. Scoring covers every document whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 3000
SAMPLE_CHARS = 8_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[tuple[str, object]]:
    """Texts and labels to learn from; ``labels`` has ``doc_id`` and ``label``."""
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # No more rows than were chosen come here, so one task can add up their lengths.
    reached = texts.join(F.broadcast(chosen), "doc_id").withColumn("reached", F.sum(F.char_length("text")).over(order))
    found = reached.filter(F.col("reached") - F.char_length("text") < SAMPLE_CHARS).orderBy(F.xxhash64("doc_id"), "doc_id")
    return [(r["text"], r["label"]) for r in found.select("text", "label").collect()]
