"""Bloom filters of a fixed size, filled by all tasks and merged on the executors.

Each key sets ``PROBES`` bits within one 64-bit word, so a lookup reads one
word. Two filters are kept while filling: keys seen at least once, and keys
seen a second time. Merging two tasks' filters needs no keys: a key that both
have seen lies in the intersection of their once-seen filters. The filters
never miss a repeated key; beyond the size they are made for they let more
single keys pass, which costs shuffling but changes no result.

The filter's size is a parameter and the only bound on what is broadcast:
``DEFAULT_BITS`` is 16 MiB, good for some 10 million keys. For larger tables
give about 16 bits a key. Filters travel compressed, so one with few keys takes
little of every executor's disk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hashing import mix

DEFAULT_BITS = 1 << 27
PROBES = 4
SEGMENTS = 16
#: Keys that are looked up at once.
PART = 1 << 17
_U = np.uint64


def _place(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word number and bit mask of each key."""
    h = mix(keys.view(_U))
    mask = np.zeros(len(h), _U)
    for i in range(PROBES):
        mask |= _U(1) << ((h >> _U(6 * i)) & _U(63))
    return (mix(h) % _U(n_words)).astype(np.int64), mask


class Filter:
    """A filled filter, compressed whenever it is pickled."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def __reduce__(self):
        return _unpacked, (zlib.compress(self.words, 1),)


def _unpacked(data: bytes) -> Filter:
    return Filter(np.frombuffer(zlib.decompress(data), _U))


def contains(held: Filter, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never false for a key that is."""
    out = np.empty(len(keys), bool)
    # In parts, since looking up takes several times the space of the keys.
    for start in range(0, len(keys), PART):
        at, mask = _place(keys[start : start + PART], len(held.words))
        out[start : start + PART] = (held.words[at] & mask) == mask
    return out


class _Filling:
    """The two filters of one task."""

    def __init__(self, n_words: int):
        self.once, self.twice = np.zeros(n_words, _U), np.zeros(n_words, _U)

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        at, mask = _place(keys, len(self.once))
        again = (counts > 1) | ((self.once[at] & mask) == mask)
        np.bitwise_or.at(self.twice, at[again], mask[again])
        np.bitwise_or.at(self.once, at, mask)


_PIECE = "segment int, at binary, once binary, twice binary"


def _fill(n_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _Filling(n_words)
        for batch in batches:
            own.add(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
        size = n_words // SEGMENTS
        for segment in range(SEGMENTS):
            once, twice = (x[segment * size : (segment + 1) * size] for x in (own.once, own.twice))
            at = np.flatnonzero(once)
            if len(at):
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([segment], pa.int32()), "at": [at.astype(np.uint32).tobytes()],
                    "once": [once[at].tobytes()], "twice": [twice[at].tobytes()],
                })

    return run


def _merge(size: int, which: int):
    """Fold the pieces of all tasks into whole segments, however many of them a partition holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *piece in zip(*batch.columns):
                at, once, twice = (np.frombuffer(x.as_buffer(), t) for x, t in zip(piece, (np.uint32, _U, _U)))
                seen = held.setdefault(segment.as_py(), (np.zeros(size, _U), np.zeros(size, _U)))
                seen[1][at] |= twice | (seen[0][at] & once)
                seen[0][at] |= once
        for segment, seen in held.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "words": [zlib.compress(seen[which], 1)]})

    return run


def _filters(keys: DataFrame, bits: int, which: int) -> Filter:
    n_words = max(bits // 64 // SEGMENTS, 1) * SEGMENTS
    size = n_words // SEGMENTS
    pieces = keys.mapInArrow(_fill(n_words), _PIECE).repartition("segment")
    out = np.zeros(n_words, _U)
    for segment, words in pieces.mapInArrow(_merge(size, which), "segment int, words binary").collect():
        out[segment * size : (segment + 1) * size] = np.frombuffer(zlib.decompress(words), _U)
    return Filter(out)


def seen_twice(keys: DataFrame, bits: int = DEFAULT_BITS) -> Filter:
    """Filter of the keys that two or more rows of the one ``long`` column hold; nulls are ignored."""
    return _filters(keys, bits, 1)


def seen(keys: DataFrame, bits: int = DEFAULT_BITS) -> Filter:
    """Filter of all keys in the one ``long`` column; nulls are ignored."""
    return _filters(keys, bits, 0)


def may_contain(df: DataFrame, keys_held: Filter, key: Column) -> Column:
    """Column telling whether the filter may hold ``key`` (a ``long`` that is never null)."""
    held = df.sparkSession.sparkContext.broadcast(keys_held)

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        return pd.Series(contains(held.value, keys.to_numpy()))

    return test(key)


def split_few(docs: DataFrame, found: DataFrame, bits: int = DEFAULT_BITS) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two: those whose ``doc_id`` isn't in ``found``, and the few others that may be."""
    key = F.xxhash64("doc_id")
    marked = docs.withColumn("_found", may_contain(docs, seen(found.select(key), bits), key))
    return marked.filter("not _found").drop("_found"), marked.filter("_found").drop("_found")


def join_few(docs: DataFrame, found: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """``docs`` left-joined with ``found`` on ``doc_id``, which ``found`` holds once each.

    Only documents that ``found`` may hold are shuffled; the others pass
    straight through with nulls. Reads ``found`` twice.
    """
    through, few = split_few(docs, found, bits)
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema if f.name != "doc_id"]
    return through.select("*", *others).unionByName(few.join(found, "doc_id", "left"))
