"""Packing of tokenised documents into sequences of a fixed capacity.

Only documents longer than a sequence are cut. Pieces are dealt by hash into
shards of about ``SHARD`` pieces, and a grouping genetic algorithm packs each
shard: a child takes the best-filled sequences of one parent whole, drops the
other parent's sequences that share a piece with them, and puts the pieces
that lost their place back by best fit. Several islands evolve each shard with
seeds of their own; between epochs every island also receives the best packing
of its neighbour. The least-filled sequences of all shards are then dealt into
fewer shards and packed again, until one shard is left, so part-filled
sequences don't add up with the shards. No task grows with the corpus.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.bpe import in_task, slices
from tillstar.llm.storage import stored
from tillstar.llm.word_tokens import WordEncoder

CAPACITY = 4096
SHARD = 16384
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 6


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """The pieces that each row's whole text gives: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids end in ``end_id``, so a null or empty text is a piece of
    one token. ``ids_crc32`` is taken over the ids as little-endian unsigned
    32-bit integers. The vocabulary file is read by the driver and has a few MB.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = in_task(WordEncoder, vocabulary.value)
        for batch in batches:
            for rows in slices(batch):
                found = []
                for row, ids in enumerate(encoder.encode(rows.column(1).to_pylist())):
                    ids = np.append(ids, np.int32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        found.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, piece, start, length, crc = (np.array(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0).take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                    "length": length, "ids_crc32": crc.astype(np.int64),
                })

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(run, schema)


class Packing:
    """Sequences of one shard: the pieces in each, and the room each has left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.room: list[int] = []

    def add(self, pieces: list[int]) -> None:
        self.bins.append(pieces)
        self.room.append(self.capacity - sum(self.lengths[p] for p in pieces))

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece where it leaves the least room, or in a new sequence."""
        open_bins: dict[int, list[int]] = {}
        mask = 0
        for i, room in enumerate(self.room):
            open_bins.setdefault(room, []).append(i)
            mask |= 1 << room
        for piece in pieces:
            length = self.lengths[piece]
            fitting = mask >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                same = open_bins[room]
                target = same.pop()
                if not same:
                    mask ^= 1 << room
            else:
                room, target = self.capacity, len(self.bins)
                self.bins.append([])
                self.room.append(room)
            self.bins[target].append(piece)
            left = self.room[target] = room - length
            open_bins.setdefault(left, []).append(target)
            mask |= 1 << left

    def quality(self) -> tuple[int, int]:
        """Fewer sequences first; then room gathered in few of them, which later steps can use."""
        return len(self.bins), -sum(r * r for r in self.room)

    def least_filled(self) -> list[int]:
        """The sequences with the most room: one, or as many as hold an eighth of all pieces."""
        order = sorted(range(len(self.bins)), key=self.room.__getitem__, reverse=True)
        held = np.cumsum([len(self.bins[i]) for i in order])
        return order[: max(1, int(np.searchsorted(held, len(self.lengths) // 8, "right")))]


def _crossed(receiver: Packing, donor: Packing, share: float) -> Packing:
    """A child with the donor's fullest sequences and what they leave of the receiver's."""
    lengths, capacity = receiver.lengths, receiver.capacity
    fullest = sorted(range(len(donor.bins)), key=donor.room.__getitem__)
    child = Packing(lengths, capacity)
    taken: set[int] = set()
    for i in fullest[: max(1, int(share * len(fullest)))]:
        child.add(list(donor.bins[i]))
        taken.update(donor.bins[i])
    displaced = []
    for pieces in receiver.bins:
        if taken.isdisjoint(pieces):
            child.add(list(pieces))
        else:
            displaced += [p for p in pieces if p not in taken]
    child.best_fit(sorted(displaced, key=lengths.__getitem__, reverse=True))
    return child


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[list[list[int]]] = ()) -> Packing:
    """The best packing that one island finds, starting from ``elites`` and random best fits.

    No piece may be longer than ``capacity``. It stops as soon as the number
    of sequences can't fall further.
    """
    chance = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    population = []
    for bins in elites:
        population.append(Packing(lengths, capacity))
        for pieces in bins:
            population[-1].add(pieces)
    while len(population) < POPULATION:
        noise = 0.02 * len(population)
        order = sorted(range(len(lengths)), key=lambda p: -lengths[p] * (1 + noise * chance.random()))
        population.append(Packing(lengths, capacity))
        population[-1].best_fit(order)
        if len(population[-1].bins) == least:
            break
    for _ in range(CHILDREN):
        population.sort(key=Packing.quality)
        if len(population[0].bins) <= least or len(population) < 2:
            break
        receiver, donor = chance.sample(population, 2)
        population[-1] = min(_crossed(receiver, donor, chance.uniform(0.2, 0.8)), population[-1], key=Packing.quality)
    return min(population, key=Packing.quality)


def _as_bins(numbers: pd.Series) -> list[list[int]]:
    order = np.argsort(numbers.to_numpy(), kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers.to_numpy()[order])) + 1)]


def _epoch(capacity: int, columns: list[str]):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard, island = key
        own = rows[rows["origin"] == rows["island"]].sort_values(["row"])
        elites = []
        for _, sent in rows[rows["sequence"] >= 0].groupby("origin"):
            elites.append(_as_bins(sent.sort_values("row")["sequence"]))
        best = evolve(own["length"].tolist(), capacity, hash((int(shard), int(island), len(elites))), elites)
        number = np.empty(len(own), np.int64)
        offset = np.empty(len(own), np.int64)
        lengths = own["length"].to_numpy()
        for i, pieces in enumerate(best.bins):
            number[pieces] = i
            offset[pieces] = np.cumsum(lengths[pieces]) - lengths[pieces]
        roomy = np.isin(number, best.least_filled())
        return own.assign(sequence=number, offset=offset, n_sequences=len(best.bins), roomy=roomy)[columns]

    return run


def _pack_shards(placed: DataFrame, capacity: int, islands: int, epochs: int) -> DataFrame:
    """``placed`` with each shard packed anew, never into more sequences than it has; -1 stands for none."""
    start = placed.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).withColumn("origin", F.col("island"))
    for epoch in range(epochs):
        packed = stored(start.groupBy("shard", "island").applyInPandas(_epoch(capacity, start.columns), start.schema), "packing")
        neighbour = F.explode(F.array_distinct(F.array(F.col("origin"), (F.col("origin") + 1) % islands)))
        start = packed.withColumn("island", neighbour)
    best = packed.groupBy("shard").agg(F.min(F.struct("n_sequences", "island")).alias("best")).select("shard", F.col("best.island"))
    return packed.join(best, ["shard", "island"]).select(*placed.columns)


def pack(pieces: DataFrame, capacity: int = CAPACITY, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes into and its ``offset`` there.

    Any table with a ``length`` column of 1 to ``capacity`` will do. It should
    be cheap to read several times.
    """
    given = pieces.columns
    names = [f"c{i}" for i in range(len(given))]
    # A sequence has at most ``capacity`` pieces, so a shard holds several and each round leaves fewer pieces.
    size = max(SHARD, 4 * capacity)
    shards, first_id = pieces.count() // size + 1, 0
    row = F.xxhash64(*given)
    placed = pieces.select(
        *[F.col(f"`{c}`").alias(n) for c, n in zip(given, names)], F.col("length").cast("long").alias("length"), row.alias("row"),
        F.pmod(row, F.lit(shards)).alias("shard"), *[F.lit(-1).cast("long").alias(c) for c in ("sequence", "offset", "n_sequences")],
        F.lit(False).alias("roomy"))
    done = None
    while True:
        number = F.col("sequence") * F.lit(shards) + F.col("shard") + F.lit(first_id)
        packed = _pack_shards(placed, capacity, islands, epochs).withColumn("sequence", number)
        settled = packed if shards == 1 else packed.filter("not roomy")
        done = done.unionByName(settled) if done else settled
        if shards == 1:
            break
        left, last = packed.agg(F.count_if("roomy"), F.max("sequence")).first()
        shards, first_id = left // size + 1, last + 1
        placed = packed.filter("roomy").withColumn("shard", F.pmod(F.xxhash64("sequence"), F.lit(shards)))
    return done.select(*[F.col(n).alias(c) for c, n in zip(given, names)], F.col("sequence").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut ``docs`` into token pieces and pack these; one row for each piece."""
    return pack(stored(token_pieces(docs, vocabulary_path, capacity), "pieces"), capacity)
