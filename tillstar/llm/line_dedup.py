"""Removal of lines that many documents repeat.

Two Bloom filters (keys seen once, keys seen again) leave only suspected
repeats to shuffle. Those are confirmed by a 128-bit digest and counted
exactly; every document that lost a line then gets its text anew, and the
others pass straight through.

A line's key is the line without white space ``[\\x20\\x09-\\x0D]`` at its ends
and with A-Z in lower case. A key of at least ``min_length`` code points that
at least ``min_documents`` documents hold is boilerplate: it stays only in the
document with the largest ``doc_id``. A null or empty text is one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import bloom
from tillstar.llm.storage import stored

_ENDS = b" \t\n\x0b\x0c\r"


def _keys(text: str, min_length: int) -> list[bytes | None]:
    """Digest of each line's key, None for a line that is too short to count."""
    out: list[bytes | None] = []
    for line in text.encode().split(b"\n"):
        key = line.strip(_ENDS).lower()
        long = len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length)
        out.append(xxhash.xxh3_128_digest(key) if long else None)
    return out


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (x.as_py() for x in batch.column("text"))


def _document_keys(min_length: int, repeated=None):
    """A row for each distinct key of each document; with a filter, only for suspected repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({k for k in _keys(text, min_length) if k}) for text in _texts(batch)]
            sizes = np.array([len(x) for x in found])
            keys = [k for x in found for k in x]
            short = np.frombuffer(b"".join(keys), np.int64)[::2] if keys else np.zeros(0, np.int64)
            if repeated is None:
                yield pa.RecordBatch.from_pydict({"key": short})
                continue
            hit = bloom.contains(repeated.value, short)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), sizes)[hit])),
                "line": pa.array([k for k, h in zip(keys, hit) if h], pa.binary()),
            })

    return run


def _rewrite(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(_texts(batch), batch.column("drop").to_pylist()):
                if drop:
                    gone, parts = set(drop), text.split("\n")
                    kept = [line for line, key in zip(parts, _keys(text, min_length)) if key not in gone]
                    texts.append("\n".join(kept))
                    lines.append(len(parts))
                    dropped.append(len(parts) - len(kept))
                else:
                    texts.append(text)
                    lines.append(text.count("\n") + 1)
                    dropped.append(0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()),
            })

    return run


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, filter_bits: int = bloom.DEFAULT_BITS
) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped`` for every row of ``docs``.

    Each row counts as a document of its own; rows that share a ``doc_id``
    lose the same lines.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    repeated = sc.broadcast(bloom.seen_twice(docs.mapInArrow(_document_keys(min_length), "key long"), filter_bits))
    suspects = stored(docs.mapInArrow(_document_keys(min_length, repeated), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, line binary"), "lines")
    boilerplate = (
        suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n") >= min_documents)
    )
    drops = stored(
        suspects.join(boilerplate, "line").filter("doc_id <> keeper")
        .groupBy("doc_id").agg(F.collect_set("line").alias("drop")), "drops",
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    return bloom.join_few(docs, drops, filter_bits).select("doc_id", "text", "drop").mapInArrow(_rewrite(min_length), schema)
