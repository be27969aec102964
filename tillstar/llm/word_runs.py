"""Stretches of a text that repeat one phrase over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
identical) that no neighbouring word extends. Runs of at least ``LEAST`` words
and ``REPEATS`` periods are reported.

The search names the basic factors of each document: all stretches of 1, 2, 4,
... words, equal names for equal stretches. Two neighbouring occurrences of a
factor of ``n`` words within ``2 * n`` words propose their distance as a period.
Inside a run the occurrences form an arithmetic progression, so proposals of
one period at consecutive words are one run, already as long as it can be. A period is
taken from the shortest factors that span it, so no run is found twice. A
stretch that occurs once in its document can't start a longer repeated one and
is dropped, which leaves little to do on ordinary prose.

Words are ``[^\\x20\\x09-\\x0D]+``, compared by 64-bit hashes. A null or empty
text has no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hashing import Block, Words, counts_to_bounds, mix, ranges, text_blocks, word_hashes, words

LEAST = 24
REPEATS = 3


class Runs(NamedTuple):
    """Runs by start, then period; starts are word numbers of the block."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _next_names(names: np.ndarray, at: np.ndarray, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the names of ``size`` words at ``at`` and at ``at + size``: names of twice as many words."""
    full = np.full(count + size, -1)
    full[at] = names
    at = at[full[at + size] >= 0]
    return full[at] * (names.max(initial=0) + 1) + full[at + size], at


def find_runs(values: np.ndarray, bounds: np.ndarray) -> Runs:
    """Runs of each document; ``values`` holds one number for each word, ``bounds`` where documents start and stop."""
    sizes = np.diff(bounds)
    # Words of different documents differ, so no factor that crosses a boundary repeats.
    names = mix(values + mix(np.repeat(np.arange(1, len(sizes) + 1), sizes).astype(np.uint64)))
    at, size, found = np.arange(len(values)), 1, []
    while len(at) and REPEATS * size < 2 * sizes.max():
        order = np.argsort(names, kind="stable")
        names, at = names[order], at[order]
        same = names[1:] == names[:-1]
        gap = np.diff(at)
        near = np.flatnonzero(same & (gap <= size) & (2 * gap > size))
        found.append(_merge(at[near], gap[near], size))
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        fresh = np.concatenate([[0], np.cumsum(~same)])
        names, at = fresh[again], at[again]
        names, at = _next_names(names, at, size, len(values))
        back = np.argsort(at)
        names, at, size = names[back], at[back], 2 * size
    start, length, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _merge(at: np.ndarray, period: np.ndarray, size: int) -> Runs:
    """Runs from proposals of factors of ``size`` words: consecutive words that propose one period."""
    order = np.argsort(at)
    at, period = at[order], period[order]
    new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(period) != 0)])[: len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    length = at[last] - at[first] + period[first] + size
    enough = length >= np.maximum(LEAST, REPEATS * period[first])
    return Runs(at[first][enough], length[enough], period[first][enough])


def _joined(block: Block, found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one space."""
    start, stop = found.start[kept], found.stop[kept]
    data = np.append(block.data, np.uint8(32))[ranges(start, stop + 1)]
    ends = np.cumsum(stop + 1 - start)
    data[ends - 1] = 32
    per_document = counts_to_bounds(np.add.reduceat(np.append(kept, False), found.bounds[:-1]) * (np.diff(found.bounds) > 0))
    bounds = np.append(0, ends)[per_document]
    inside = np.ones(len(data), bool)
    filled = np.diff(bounds) > 0
    inside[bounds[1:][filled] - 1] = False
    offsets = counts_to_bounds(np.diff(bounds) - filled)
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found = words(block)
            runs = find_runs(word_hashes(block, found), found.bounds)
            # What follows the first period of a run only repeats it.
            change = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(change, runs.start + runs.period, 1)
            np.add.at(change, runs.start + runs.length, -1)
            kept = np.cumsum(change)[:-1] == 0
            owner = np.searchsorted(found.bounds, runs.start, "right") - 1
            fields = [runs.start - found.bounds[owner], runs.length, runs.period]
            offsets = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(block.first, len(block)),
                "n_words": np.diff(found.bounds),
                "runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([*map(pa.array, fields)], ["start", "length", "period"])),
                "text": _joined(block, found, kept),
            })


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` and the ``text`` with one period left of each run, for every row of ``docs``.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and
    ``period``, by start, then period. ``text`` is the kept words joined by one space.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, " \
        "runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_search, schema)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row for each document of :func:`collapse_runs`: its most repetitive run, and digests of all runs and of the text.

    Of runs with as many repetitions (length over period) the one that starts first
    counts, then the one with the smallest period. ``exponent_milli`` is that
    number in thousandths, rounded down.
    """
    # Quotients of whole numbers below 10^8 are equal, and in order, as doubles too.
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("*", F.array_max(ranked).alias("best"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
