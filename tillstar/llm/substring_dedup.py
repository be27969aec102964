"""Removal of word passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. Hashing every window
would shuffle the whole corpus; instead, short anchors are hashed only where
the word position modulo ``PERIOD`` lies in a difference cover. For any two
positions there is a shift below ``PERIOD`` that brings both onto the cover, so
two equal windows always share an anchor, wherever they start. Only windows
around an anchor that occurs twice are hashed whole and compared.

Words are ``[^\\x20\\x09-\\x0D]+``. A word goes if a window over it also starts
earlier: in a document with a smaller ``doc_id``, or before it in the same one.
Rows that share a ``doc_id`` and text count as one document. Windows are equal when their
64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm import bloom
from tillstar.llm.bpe import slices
from tillstar.llm.hashing import Prefix, ranges, text_blocks, word_hashes, words
from tillstar.llm.storage import stored

WINDOW = 20
PERIOD = 13
#: Every number modulo 13 is a difference of two of these.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Documents whose windows a task holds at once.
ROWS = 1000


def _windows(batch: pa.RecordBatch):
    """For each block: its hashes, each word's place in its document, and the words left from there on."""
    for block in text_blocks(batch.column("text")):
        found = words(block)
        sizes = np.diff(found.bounds)
        place = ranges(np.zeros(len(sizes), np.int64), sizes)
        yield block, found, Prefix(word_hashes(block, found)), place, np.repeat(sizes, sizes) - place


_on_cover = np.isin(np.arange(PERIOD), COVER)


def _anchors(prefix: Prefix, place: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers at which anchors start, and the anchors' hashes."""
    at = np.flatnonzero(_on_cover[place % PERIOD] & (left >= ANCHOR) & (place + left >= WINDOW))
    return at, prefix.span(at, at + ANCHOR).view(np.int64)


def _anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, prefix, place, left in _windows(batch):
            keys, counts = np.unique(_anchors(prefix, place, left)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": np.repeat(keys, np.minimum(counts, 2))})


def _candidates(repeated):
    """Hash and place of each window that holds an anchor found twice.

    ``later`` tells that the window also starts earlier within the same run of rows,
    which settles it. So a passage that a third of all documents hold leaves each
    run once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in slices(whole, ROWS)):
            parts = []
            for block, found, prefix, place, left in _windows(batch):
                at, keys = _anchors(prefix, place, left)
                at = at[bloom.contains(repeated.value, keys)]
                change = np.zeros(len(place) + 1, np.int64)
                np.add.at(change, np.maximum(at - (PERIOD - 1), at - place[at]), 1)
                np.add.at(change, at + 1, -1)
                start = np.flatnonzero((np.cumsum(change)[:-1] > 0) & (left >= WINDOW))
                row = np.searchsorted(found.bounds, start, "right") - 1 + block.first
                parts.append((row, place[start], prefix.span(start, start + WINDOW).view(np.int64)))
            if not parts:
                continue
            row, start, window = (np.concatenate(x) for x in zip(*parts))
            rank = pc.rank(batch.column("doc_id"), tiebreaker="dense").to_numpy().astype(np.int64)[row]
            order = np.lexsort((start, rank, window))
            row, start, window, rank = (x[order] for x in (row, start, window, rank))
            first = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]])[: len(window)])
            own = np.repeat(first, np.diff(np.append(first, len(window))))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": start.astype(np.int32), "window": window,
                "later": (rank != rank[own]) | (start != start[own]),
            })

    return run


def _later(places: DataFrame) -> DataFrame:
    """Places of windows that also start earlier."""
    order = ["doc_id", "start"]
    ranked = places.filter("not later").withColumn("rank", F.rank().over(Window.partitionBy("window").orderBy(*order)))
    return places.filter("later").select(*order).unionByName(ranked.filter("rank > 1").select(*order))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (rows for whole in batches for rows in slices(whole, ROWS)):
        kept, sizes, removed = [], [], []
        for text, starts in zip(batch.column("text"), batch.column("starts")):
            found = text.as_py().encode().split()
            sizes.append(len(found))
            if starts.is_valid:
                starts = np.unique(starts.values.to_numpy())
                change = np.zeros(len(found) + 1, np.int32)
                change[starts] += 1
                change[starts + WINDOW] -= 1
                gone = np.cumsum(change)[:-1] > 0
                found = [w for w, g in zip(found, gone.tolist()) if not g]
            kept.append(b" ".join(found).decode())
            removed.append(sizes[-1] - len(found))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
            "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        })


def drop_repeated_passages(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS) -> DataFrame:
    """``doc_id``, the kept words as ``text``, ``n_words`` before and ``n_removed`` for every row of ``docs``.

    A null text has no words. ``filter_bits`` sizes the broadcast filter of
    repeated anchors; a small one only lets more windows be compared.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    anchors = docs.mapInArrow(_anchor_keys, "key long").groupBy("key").count().filter("count > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(bloom.seen(anchors.select("key"), filter_bits))
    schema = f"doc_id {id_type}, start int, window long, later boolean"
    places = stored(docs.filter("doc_id is not null").mapInArrow(_candidates(repeated), schema), "windows")
    starts = stored(_later(places).groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "passages")
    joined = bloom.join_few(docs, starts, filter_bits).select("doc_id", "text", "starts")
    return joined.mapInArrow(_cut, f"doc_id {id_type}, text string, n_words long, n_removed long")
