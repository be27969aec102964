"""Exact deduplication of texts by two passes over a Bloom filter.

The first pass notes which text digests may occur twice; in the second, only
rows with such a digest are shuffled and grouped. All others pass straight
through. Two texts are equal when they are the same after each run of white
space ``[\\x20\\x09-\\x0D]`` has become one space. A null text counts as
empty. Of equal texts the row with the smallest ``doc_id`` stays (a null
``doc_id`` sorts last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import bloom
from tillstar.llm.storage import stored


def text_digest(text: Column) -> Column:
    """SHA-256, in hex, of the text with its white space evened out.

    Single spaces, by far the most common, match nothing and are left as they are.
    """
    uneven = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), uneven, " "), 256)


def find_duplicates(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: the row that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Rows that
    repeat both ``doc_id`` and text are all marked as kept here, since their
    ids can't tell them apart; :func:`drop_duplicates` leaves one of them.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    key = F.xxhash64("text_sha256")
    repeated = bloom.seen_twice(digests.select(key), filter_bits)
    marked = digests.withColumn("suspect", bloom.may_contain(digests, repeated, key))
    groups = (
        marked.filter("suspect").groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    columns = ("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    single = marked.filter("not suspect").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return single.select(*columns).unionByName(marked.filter("suspect").join(groups, "text_sha256").select(*columns))


def drop_duplicates(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS) -> DataFrame:
    """The rows of ``docs`` with one row for each text, all columns as they were.

    Each task sends on at most one row for a text, so a text that a third
    of the corpus repeats is no load on the task that receives it.
    """
    digest = text_digest(F.col("text"))
    repeated = bloom.seen_twice(docs.select(F.xxhash64(digest)), filter_bits)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    held = docs.select(row.alias("row"), digest.alias("digest"))
    marked = held.withColumn("suspect", bloom.may_contain(held, repeated, F.xxhash64("digest")))
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    first = marked.filter("suspect").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return marked.filter("not suspect").select("row.*").unionByName(first.select("row.*"))
