"""Groups of near copies by bottom-k sketches of their word pairs.

Two documents are linked when ``100 * intersection >= 80 * union`` of their
distinct pairs of neighbouring words (A-Z as a-z). One hash function orders all
pairs; a document's sketch is its ``SKETCH`` smallest values.

1. Every run of ``RUN`` values that follow one another in a sketch leads an inverted
   list of the documents that have it. Linked documents have such a run in common. Others
   rarely do, however many documents share their single word pairs by chance.
2. The first document of each list is compared with all others in it, by their
   sketches. That gathers a family of near copies, however large, without looking
   at its pairs. Lists that still hold several families are searched for pairs
   that join these.
3. Within each family, sets are compared exactly, on whole texts. Large families
   are compared part by part.

Sketches tell how many of the smallest values in their union both hold. The
sketches of a linked pair share fewer than ``SHARED`` values, or no run, with a probability
below one in a billion; among sets that fit into their sketch no linked pair is missed.

Documents with equal sets are one from the start. Sets and word pairs are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import bloom
from tillstar.llm.components import connected_components
from tillstar.llm.hashing import Prefix, mix, text_blocks, word_hashes, words
from tillstar.llm.ngram_join import _groups as whole_groups
from tillstar.llm.ngram_join import join_sets, set_id
from tillstar.llm.storage import stored

SHINGLE = 2
SKETCH = 64
SHARED = 29
#: Neighbouring values of a sketch that lead a list together.
RUN = 3
#: Sets up to this size are also listed under two values: those of four and five may share no longer run.
SMALL = 5
#: Documents of a family, or of a list's main family, that meet in one task, twice over.
PART = 512
_U = np.uint64
_NONE = np.uint32(0xFFFFFFFF)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct word pairs of each text; a single word is a set of its own, and no word gives the empty set."""
    for block in text_blocks(column):
        found = words(block)
        prefix = Prefix(word_hashes(block, found, fold_case=True))
        pairs, bounds = prefix.windows(SHINGLE), found.bounds.tolist()
        for start, stop in zip(bounds, bounds[1:]):
            if stop - start == 1:
                yield mix(prefix.span(np.array([start]), np.array([stop])) + _U(1))
            else:
                yield np.unique(pairs[start : max(stop - 1, start)])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), set_id(s), s[:SKETCH].tobytes(), (s[:SKETCH] >> _U(32)).astype(np.uint32).tobytes()) for s in shingle_sets(batch.column("text"))]
        size, number, sketch, signature = zip(*found) if found else ((),) * 4
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(size, pa.int64()), "set": pa.array(number, pa.int64()),
            "sketch": pa.array(sketch, pa.binary()), "signature": pa.array(signature, pa.binary()),
        })


def sketch_runs(sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of neighbouring values in the sketches, and the sketch that it is from."""
    value = np.frombuffer(b"".join(sketches), _U)
    size = np.array([len(s) // 8 for s in sketches], np.int64)
    owner = np.repeat(np.arange(len(size)), size)
    keys, owners, run = [], [], mix(value)
    for n in range(2, RUN + 1):
        run = mix(run[:-1] + value[n - 1 :])
        own = owner[: len(run)]
        whole = (own == owner[n - 1 :]) & ((n == RUN) | (size[own] <= SMALL))
        keys.append(run[whole].view(np.int64))
        owners.append(own[whole])
    return np.concatenate(keys), np.concatenate(owners)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, counts = np.unique(sketch_runs(batch.column(0).to_pylist())[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"value": values, "n": counts})


def _listed(repeated):
    """The runs under which each document is listed: those that another one has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, owner = sketch_runs(batch.column("sketch").to_pylist())
            again = bloom.contains(repeated.value, value)
            yield pa.RecordBatch.from_pydict({"value": value[again], **{c: batch.column(c).take(pa.array(owner[again])) for c in ("set", "size")}})

    return run


def _signatures(column: pa.Array) -> np.ndarray:
    """The upper halves of each sketch's values; short sketches are filled up."""
    out = np.full((len(column), SKETCH), _NONE)
    for row, signature in enumerate(column.to_pylist()):
        out[row, : len(signature) // 4] = np.frombuffer(signature, np.uint32)
    return out


def shared_values(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """How many of the smallest values of the union of two sketches both hold; 0 if the documents can't be similar."""
    near = np.flatnonzero((5 * size_a >= 4 * size_b) & (5 * size_b >= 4 * size_a))
    out = np.zeros(len(a), np.int64)
    for part in np.array_split(near, len(near) // 20_000 + 1):
        union = np.sort(np.concatenate([a[part], b[part]], axis=1), axis=1)
        both = (union[:, 1:] == union[:, :-1]) & (union[:, 1:] != _NONE)
        rank = np.arange(1, 2 * SKETCH) - np.cumsum(both, axis=1)
        whole = (size_a[part] <= SKETCH) & (size_b[part] <= SKETCH)
        overlap = np.where(whole, both.sum(axis=1), (both & (rank < SKETCH)).sum(axis=1))
        enough = np.where(whole, 9 * overlap >= 4 * (size_a[part] + size_b[part]), overlap >= SHARED)
        out[part] = np.where(enough, overlap, 0)
    return out


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
        shared = shared_values(*(_signatures(batch.column(c)) for c in ("signature_a", "signature_b")), *sizes)
        yield batch.select(["a", "b"]).filter(pa.array(shared > 0))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar and join the families in each list."""
    for table in whole_groups(batches, "meeting"):
        key, number, root, size = (table[c].to_numpy() for c in ("meeting", "set", "root", "size"))
        # Families are told apart within each list.
        root = np.unique(np.stack([key, root]), axis=1, return_inverse=True)[1]
        signatures = _signatures(table["signature"].combine_chunks())
        stop, rows, distance = np.searchsorted(key, key, "right"), np.arange(len(key)), 1
        while len(rows := rows[rows + distance < stop[rows]]):
            a = rows[root[rows] != root[rows + distance]]
            a = a[shared_values(signatures[a], signatures[a + distance], size[a], size[a + distance]) > 0]
            _, first = np.unique(np.stack([root[a], root[a + distance]]), axis=1, return_index=True)
            for i in a[first].tolist():
                root[root == root[i]] = root[i + distance]
            yield pa.RecordBatch.from_pydict({"a": number[a[first]], "b": number[a[first] + distance]})
            distance += 1


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what is similar among the documents of each meeting, by their full sets."""
    for table in whole_groups(batches, "meeting"):
        key, number = table["meeting"].to_numpy(), table["set"].to_numpy()
        sets = [*shingle_sets(table["text"])]
        # Rows of another text with the same id go.
        own = np.flatnonzero([set_id(s) == n for s, n in zip(sets, number.tolist())])
        starts = np.flatnonzero(np.concatenate([[True], np.diff(key[own]) != 0])) if len(own) else own
        for rows in np.split(own, starts[1:]):
            links = join_sets([sets[i] for i in rows]) if len(rows) > 1 else []
            a, b = (number[rows[[*x]]] for x in zip(*links)) if links else (number[:0],) * 2
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, filter_bits: int) -> DataFrame:
    """Pairs of similar sets that connect all similar sets among those that ``pairs`` connect."""
    families = connected_components(pairs)
    parts = families.groupBy("root").agg(F.floor(F.count(F.lit(1)) / PART + 1).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    placed = families.join(parts, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")
    members = stored(placed.select(meeting, F.col("node").alias("set")), "members")
    needed = stored(families.join(sets, families["node"] == sets["set"]).select("set", F.col("least").alias("doc_id")), "needed")
    texts = bloom.join_few(docs, needed, filter_bits).filter("set is not null").select("set", "text")
    met = members.join(texts, "set").select("meeting", "set", "text").repartition("meeting").sortWithinPartitions("meeting")
    return met.mapInArrow(_linked, "a long, b long")


def first_pairs(lists: DataFrame) -> DataFrame:
    """The first document of each list beside all others in it whose size lets them be similar."""
    near = lists.filter("set <> first and 5 * size >= 4 * first_size and 5 * first_size >= 4 * size")
    return near.select(F.col("first").alias("a"), F.col("set").alias("b")).distinct()


def _with_sketches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        named = sets.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"), F.col("signature").alias(f"signature_{side}"))
        pairs = pairs.join(named, side)
    return pairs


def _joining_pairs(lists: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs that join families which ``pairs`` leave apart though some list holds both."""
    roots = connected_components(pairs)
    for name in ("set", "first"):
        named = roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        lists = lists.join(named, name, "left").withColumn(f"{name}_root", F.coalesce(f"{name}_root", name))
    lists = stored(lists.select("value", "set", F.col("set_root").alias("root"), (F.col("set_root") == F.col("first_root")).alias("main")), "lists")
    mixed = lists.groupBy("value").agg(F.count_if("main").alias("n"), F.count_if(~F.col("main")).alias("others")).filter("others > 0")
    parts = stored(mixed.select("value", F.floor(F.col("n") / PART + 1).alias("parts")), "parts")
    # The main family of a list is dealt out; each part of it meets all others.
    part = F.when(F.col("main"), F.array(F.pmod(F.xxhash64("set"), F.col("parts")))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    met = lists.join(parts, "value").select("set", "root", "value", F.explode(part).alias("part"))
    met = met.join(sets.select("set", "size", "signature"), "set").select(F.xxhash64("value", "part").alias("meeting"), "set", "root", "size", "signature")
    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_met, "a long, b long")


def near_duplicates(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included; that document is kept. A null text is without words; texts without
    words are linked with nothing, and so are rows without ``doc_id``.
    """
    sc, id_type = docs.sparkSession.sparkContext, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = stored(docs.mapInArrow(_sketched, f"doc_id {id_type}, n_shingles long, set long, sketch binary, signature binary"), "sketches")
    sets = stored(
        own.filter("n_shingles > 0 and doc_id is not null").groupBy("set")
        .agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"), *[F.first(c).alias(c) for c in ("sketch", "signature")]), "sets")

    counted = sets.select("sketch").mapInArrow(_runs, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).filter("n > 1")
    repeated = sc.broadcast(bloom.seen(counted.select("value"), filter_bits))
    index = stored(sets.select("set", "size", "sketch").mapInArrow(_listed(repeated), "value long, set long, size long"), "index")

    first = index.groupBy("value").agg(F.min(F.struct("set", "size")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    firsts = stored(first.select("value", F.col("first.set").alias("first"), F.col("first.size").alias("first_size")), "firsts")
    lists = stored(index.join(firsts, "value"), "lists")
    pairs = first_pairs(lists)
    pairs = stored(_with_sketches(pairs, sets).mapInArrow(_estimated, "a long, b long"), "pairs")
    pairs = pairs.unionByName(stored(_joining_pairs(lists, sets, pairs), "pairs"))
    roots = connected_components(_links(docs, sets, pairs, filter_bits))

    classes = sets.select("set", "least").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    named = classes.join(classes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    found = own.drop("sketch", "signature").join(stored(named, "classes"), "set", "left").select("doc_id", "n_shingles", component)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
