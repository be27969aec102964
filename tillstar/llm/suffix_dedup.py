"""Removal of byte strings that occur more than once, by distributed prefix doubling.

A string of ``length`` bytes that occurs twice holds, in both places, the same
smallest hash of ``first`` bytes, somewhat under a quarter of its length. That
gives positions that equal strings agree on ("anchors"), about one for every 150
bytes if strings have 400, so not every byte of the corpus has to be sorted.
Around anchors whose first bytes recur, positions are taken ``SPAN`` bytes apart
and ranked by prefix doubling: Spark sorts the pairs (rank of the first h bytes,
rank of the next h), gives equal pairs a new rank for 2h bytes, drops positions
that have become unique, and doubles h until the ``core`` is ranked, which is
four times ``first``. Equal pairs get their new rank from their contents, so a
string that a third of the corpus repeats may lie in any number of sorted
partitions.

Each ranked core stands for the up to ``SPAN`` strings that contain it. Where the bytes on both sides repeat too, all of them do; the few
others, at the ends of repeated passages, are compared one by one. Strings are
equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.llm import bloom
from tillstar.llm.bpe import slices
from tillstar.llm.hashing import BYTE_VALUE, Prefix, counts_to_bounds, mix, ranges, text_blocks
from tillstar.llm.storage import stored

#: Bytes of a repeated string, unless told otherwise.
LENGTH = 400
DOUBLINGS = 2
#: Strings that share a core; a length is this less one, and a multiple of four.
SPAN = 33
#: Documents that a task cuts at once.
ROWS = 1000
_U = np.uint64
_LOW = _U(0xFFFFFFFF)


def _parts(length: int) -> tuple[int, int]:
    """Bytes that are hashed first, and bytes of the core, in strings of ``length`` bytes."""
    first, rest = divmod(length - SPAN + 1, 1 << DOUBLINGS)
    if first < 1 or rest:
        raise ValueError(f"length must be a multiple of {1 << DOUBLINGS} above {SPAN - 1}, not {length}")
    return first, first << DOUBLINGS


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours, by its first."""
    n = len(values)
    rows = np.full((-(-n // width), width), ~_U(0))
    rows.reshape(-1)[:n] = values
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _anchored(batch: pa.RecordBatch, length: int):
    """For each block: hashes, first-bytes hash by position, start and anchor of every whole string."""
    size, _ = _parts(length)
    for block in text_blocks(batch.column("text")):
        n = len(block.data)
        if n < length:
            continue
        prefix = Prefix(BYTE_VALUE[block.data])
        first = prefix.windows(size)
        # Hash above, position below: of equal hashes the leftmost is taken, wherever the string lies.
        least = _sliding_least((first & ~_LOW) | np.arange(len(first), dtype=_U), length - size + 1)
        end = np.repeat(block.bounds[1:], np.diff(block.bounds))[: len(least)]
        start = np.flatnonzero(np.arange(length, length + len(least)) <= end)
        if len(start):
            yield block, prefix, first, start, (least[start] & _LOW).astype(np.int64)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a new value begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _anchor_keys(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, first, _, anchor in _anchored(batch, length):
                keys, counts = np.unique(first[anchor[_changes(anchor)]].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": np.repeat(keys, np.minimum(counts, 2))})

    return run


def _paired(rank: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The rank of a pair; equal pairs have equal ranks."""
    return mix(rank.view(_U) * _U(0x9E3779B97F4A7C15) + mix(following.view(_U))).view(np.int64)


def _bytes_of(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """A binary column of the given stretches."""
    offsets = counts_to_bounds(stop - start).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(start, stop)])])


_POSITION = "at int, before int, after int, rank long, next0 long, next1 long, core long, whole long, left binary, right binary"


def _positions(repeated, length: int):
    """Positions to rank, each with its ``before``/``after``: how far ahead its first and last string start."""
    size, core = _parts(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, prefix, first, start, anchor in _anchored(batch, length):
                own = _changes(anchor)
                hit = bloom.contains(repeated.value, first[anchor[own]].view(np.int64))
                hit = np.repeat(hit, np.diff(np.append(own, len(anchor))))
                start, anchor = start[hit], anchor[hit]
                if not len(start):
                    continue
                at = anchor - (anchor - start) // SPAN * SPAN
                begins = _changes(at)
                at, ends = at[begins], np.append(begins[1:], len(at)) - 1
                before, after = at - start[begins], at - start[ends]
                parts = [prefix.span(at + a * size, at + b * size).view(np.int64) for a, b in ((0, 1), (1, 2), (2, 4))]
                whole = prefix.span(at - before, at - after + length) + before.astype(_U) * _U(0xBF58476D1CE4E5B9)
                row = np.searchsorted(block.bounds, at, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row + block.first)),
                    "at": (at - block.bounds[row]).astype(np.int32), "before": before.astype(np.int32), "after": after.astype(np.int32),
                    "rank": parts[0], "next0": parts[1], "next1": parts[2],
                    "core": _paired(_paired(parts[0], parts[1]), parts[2]), "whole": whole.view(np.int64),
                    "left": _bytes_of(block.data, at - before, at), "right": _bytes_of(block.data, at + core, at - after + length),
                })

    return run


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New ranks of sorted pairs, without those that differ from both neighbours.

    The rows at either end of a batch stay, as a neighbour may be elsewhere.
    """
    for batch in batches:
        rank, following = (batch.column(i).to_numpy() for i in (2, 3))
        same = (rank[1:] == rank[:-1]) & (following[1:] == following[:-1])
        stay = np.concatenate([[True], same]) | np.concatenate([same, [True]])
        columns = [*batch.columns[:2], pa.array(_paired(rank, following)), *batch.columns[4:]]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:3], *batch.schema.names[4:]]).filter(pa.array(stay))


def rank_by_doubling(positions: DataFrame) -> DataFrame:
    """``doc_id, at`` and final ``rank`` of the positions whose core may recur."""
    ranked = positions.select("doc_id", "at", "rank", *[f"next{i}" for i in range(DOUBLINGS)])
    for i in range(DOUBLINGS):
        order = ["rank", f"next{i}", "doc_id", "at"]
        ordered = ranked.repartitionByRange(*order).sortWithinPartitions(*order)
        ranked = stored(ordered.mapInArrow(_rerank, ranked.drop(f"next{i}").schema), f"ranks{i}")
    return ranked


def repeated_strings(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and the byte ranges ``start`` to ``stop`` of strings of ``length`` bytes that also occur elsewhere."""
    sc = docs.sparkSession.sparkContext
    anchors = docs.mapInArrow(_anchor_keys(length), "key long").groupBy("key").count().filter("count > 1")
    repeated = sc.broadcast(bloom.seen(anchors.select("key"), filter_bits))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_POSITION}"
    positions = stored(docs.mapInArrow(_positions(repeated, length), schema), "positions")
    cores = bloom.seen(rank_by_doubling(positions).select("rank"), filter_bits)
    positions = positions.filter(bloom.may_contain(positions, cores, F.col("core")))

    contexts = stored(positions.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n")), "contexts")
    mixed = contexts.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("n").alias("least")).filter("n > 1 and least = 1")
    unclear = bloom.seen(mixed.select("core"), filter_bits)
    edges = (
        positions.filter(bloom.may_contain(positions, unclear, F.col("core")))
        .groupBy("core", "whole").agg(*[F.first(c).alias(c) for c in ("before", "after", "left", "right")], F.count(F.lit(1)).alias("n"))
        .withColumn("ahead", F.explode(F.sequence("after", "before")))
    )
    key = F.xxhash64(
        "core", "ahead", F.substr("left", F.col("before") - F.col("ahead") + 1, F.col("ahead")),
        F.substr("right", F.lit(1), F.lit(SPAN - 1) - F.col("ahead")),
    )
    strings = edges.select("whole", "ahead", "n", key.alias("string"))
    twice = strings.groupBy("string").agg(F.sum("n").alias("found")).filter("found > 1").select("string")
    partly = (
        strings.filter("n = 1").join(twice, "string").groupBy("whole")
        .agg(F.max("ahead").alias("first"), F.min("ahead").alias("last"))
    )
    none = F.lit(None).cast("int")
    found = contexts.filter("n > 1").select("whole", none.alias("first"), none.alias("last")).unionByName(partly)
    # Strings of one position all overlap, so the first and the last bound what they cover.
    return positions.select("doc_id", "at", "before", "after", "whole").join(found, "whole").select(
        "doc_id", (F.col("at") - F.coalesce("first", "before")).alias("start"),
        (F.col("at") - F.coalesce("last", "after") + length).alias("stop"),
    )


def _remaining(data: bytes, spans: pa.Scalar) -> tuple[bytes, int]:
    """The bytes outside all spans, and how many separate runs are gone."""
    if not spans.is_valid or not data:
        return data, 0
    start, stop = (spans.values.field(i).to_numpy() for i in (0, 1))
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, stop, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (rows for whole in batches for rows in slices(whole, ROWS)):
        data = [text.as_py().encode() for text in batch.column("text")]
        kept, runs = zip(*map(_remaining, data, batch.column("spans"))) if data else ((), ())
        sizes = np.array([len(d) for d in data], np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "row": batch.column("row"), "kept": pa.array(kept, pa.binary()), "n_bytes": sizes,
            "n_removed": sizes - np.array([len(k) for k in kept], np.int64), "n_spans": pa.array(runs, pa.int64()),
        })


def _kept_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _cut(batches):
        texts = pa.array([k.as_py().decode("utf-8", "ignore") for k in batch.column("kept")], pa.string())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "row": batch.column("row"), "text": texts})


def _with_spans(docs: DataFrame, filter_bits: int, length: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``text`` and all other columns as ``row``: of texts to leave as they are, and of others with their ``spans``."""
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), others.alias("row"))
    found = repeated_strings(docs.select("doc_id", "text").filter("doc_id is not null"), filter_bits, length)
    spans = stored(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans")
    whole, others = bloom.split_few(docs, spans, filter_bits)
    # Shuffled even if the spans are few, so that no task needs one Python worker to look ids up and another to cut.
    return whole, others.repartition("doc_id").join(spans, "doc_id", "left").select("doc_id", "text", "row", "spans")


def drop_repeated_strings(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the ``kept`` bytes, ``n_bytes`` before, ``n_removed`` and ``n_spans`` for every row of ``docs``.

    Every byte that a repeated string covers goes, at each of its places. A
    null text is empty. Rows without ``doc_id`` are left as they are; rows that
    share one lose the same bytes, so give rows ids of their own. The kept bytes
    need not be valid UTF-8, since strings may begin within a character.
    """
    whole, joined = _with_spans(docs.select("doc_id", "text"), filter_bits, length)
    numbers = ("kept binary", "n_bytes long", "n_removed long", "n_spans long")
    schema = StructType([*joined.select("doc_id", "row").schema, *StructType.fromDDL(", ".join(numbers))])
    none = F.lit(0).cast("long")
    uncut = whole.select(
        "doc_id", F.col("text").cast("binary").alias("kept"), F.octet_length("text").cast("long").alias("n_bytes"),
        none.alias("n_removed"), none.alias("n_spans"),
    )
    return uncut.unionByName(joined.mapInArrow(_cut, schema).drop("row"))


def clean_texts(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes removed from ``text``, all other columns as they were.

    What is left of a character that a string cut through goes as well.
    """
    whole, joined = _with_spans(docs, filter_bits, length)
    schema = StructType([*joined.select("doc_id", "row").schema, StructField("text", StringType())])
    own = ("doc_id", "text")
    columns = [F.col(c) if c in own else F.col(f"row.`{c}`") for c in docs.columns]
    return whole.select(*columns).unionByName(joined.mapInArrow(_kept_texts, schema).select(*columns))
