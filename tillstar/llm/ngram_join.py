"""Groups of documents whose sets of word shingles are similar.

Two documents are linked when ``100 * intersection >= 80 * union`` of their
distinct shingles of ``SHINGLE`` words (A-Z as a-z). The result names each
document's connected component, which needs no list of all linked pairs:

1. Under one fixed order of all shingles, the sets of a linked pair share one of
   their first fifth ("prefix"). Shingles that many documents hold come last in
   that order, so hardly any prefix holds one.
2. Sets that share a prefix shingle are compared by a histogram that bounds
   their intersection from above. It has a bin for every few shingles, as one of fixed
   size can't tell long texts apart. What remains falls into families of near copies,
   so that each set is sent on once, not once for each shingle.
3. Each family is joined by T-occurrence search: a set's inverted lists are
   ordered by length, the short ones are merged into candidates, and the
   longest are either probed for the candidates by binary search or merged
   too, whichever reads less. A pair that is already connected isn't counted.

Documents with equal sets are one set from the start, so exact copies cost
nothing. Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import bloom
from tillstar.llm.bpe import slices
from tillstar.llm.components import connected_components
from tillstar.llm.hashing import Prefix, counts_to_bounds, mix, ranges, text_blocks, word_hashes, words
from tillstar.llm.storage import stored

SHINGLE = 5
#: Shingles in the prefixes of more documents than this come last.
FREQUENT = 100
#: Bins of a histogram: at least, and at most. In between, none holds over ``LOAD`` shingles on average.
BINS = 64
MOST_BINS = 4096
LOAD = 8
#: Distinct repeated shingles of a bucket, whose sets are compared in one task.
BUCKET = 200_000
#: Sets of a family that meet in one task, twice over; larger families are compared part by part.
PART = 4096
#: The same for the shingles of these sets.
PART_SHINGLES = 1 << 20
#: Documents whose sets a task holds at once.
ROWS = 1000
_U = np.uint64


def shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles of each text; a short text is one shingle, one without words has none."""
    for block in text_blocks(batch.column("text")):
        found = words(block)
        prefix = Prefix(word_hashes(block, found, fold_case=True))
        shingles, bounds = prefix.windows(SHINGLE), found.bounds.tolist()
        for row, (start, stop) in enumerate(zip(bounds, bounds[1:]), block.first):
            if stop - start >= SHINGLE:
                yield row, np.unique(shingles[start : stop - SHINGLE + 1])
            elif stop > start:
                yield row, mix(prefix.span(np.array([start]), np.array([stop])) + _U(stop - start))
            else:
                yield row, shingles[:0]


def set_id(shingles: np.ndarray) -> int:
    """One number for a set; 0 for the empty one."""
    if not len(shingles):
        return 0
    return int(mix(mix(shingles + _U(len(shingles))).sum(dtype=_U, keepdims=True)).view(np.int64)[0]) or 1


def _prefix_length(n: int) -> int:
    return n - -(-4 * n // 5) + 1


def _looked_up(n: int) -> int:
    """How many shingles of a set the first pass counts: its prefix and what may take the place of frequent ones."""
    return min(n, _prefix_length(n) * 5 // 4 + 8)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, len(s), set_id(s)) for row, s in shingle_sets(batch)]
        row, size, number = (np.array(x, np.int64) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(row)), "n_shingles": size, "set": number})


def _first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: set[int] = set()
    for batch in (rows for whole in batches for rows in slices(whole, ROWS)):
        distinct = {n: s[: _looked_up(len(s))].copy() for _, s in shingle_sets(batch) if (n := set_id(s)) not in done}
        done.update(distinct)
        keys, counts = np.unique(np.concatenate([*distinct.values(), np.zeros(0, _U)]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"shingle": keys.view(np.int64), "n": counts})


def _bins(size: np.ndarray) -> np.ndarray:
    """How many bins the histogram of a set has: a power of two that grows with it."""
    bins = np.full(len(size), BINS)
    while (few := (size > LOAD * bins) & (bins < MOST_BINS)).any():
        bins[few] *= 2
    return bins


def _histogram(shingles: np.ndarray, bins: int) -> bytes:
    """How many shingles fall into each bin, modulo 16, in half a byte each."""
    counts = np.bincount((shingles & _U(bins - 1)).astype(np.int64), minlength=bins).astype(np.uint8) & 15
    return (counts[::2] << 4 | counts[1::2]).tobytes()


class Histograms:
    """Histograms of many sets, which bound from above how many shingles two of them share."""

    def __init__(self, size: np.ndarray, histograms: pa.Array):
        self.size, self.bins = size, _bins(size)
        self.start = counts_to_bounds(self.bins // 2)
        self.data = np.frombuffer(b"".join(histograms.to_pylist()), np.uint8)

    def _rows(self, rows: np.ndarray, bins: int) -> np.ndarray:
        out = np.empty((len(rows), bins), np.uint8)
        for own in np.unique(self.bins[rows]).tolist():
            at = np.flatnonzero(self.bins[rows] == own)
            halves = self.data[self.start[rows[at]][:, None] + np.arange(own // 2)]
            counts = np.stack([halves >> 4, halves & 15], axis=2)
            # A bin of the smaller histogram holds what several of the larger one do.
            out[at] = counts.reshape(len(at), own // bins, bins).sum(axis=1, dtype=np.uint8)
        return out

    def may_be_similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the sets in rows ``a`` may be similar to those in ``b``; never false for a similar pair."""
        out = _enough(np.minimum(self.size[a], self.size[b]), self.size[a], self.size[b])
        bins = np.minimum(self.bins[a], self.bins[b])
        for n in np.unique(bins[out]).tolist():
            pairs = np.flatnonzero(out & (bins == n))
            for part in np.array_split(pairs, len(pairs) * n // (1 << 21) + 1):
                x, y = a[part], b[part]
                apart = (self._rows(x, n) - self._rows(y, n)) & 15
                apart = np.minimum(apart, 16 - apart).sum(axis=1, dtype=np.int64)
                out[part] = _enough((self.size[x] + self.size[y] - apart) // 2, self.size[x], self.size[y])
        return out


def _prefix_sets(batch: pa.RecordBatch, frequent: bloom.Filter, done: set[int]) -> tuple[dict[int, np.ndarray], list[np.ndarray]]:
    """The sets of a batch that aren't ``done`` yet, by their number, and where in each its prefix lies."""
    sets = {n: s for _, s in shingle_sets(batch) if len(s) and (n := set_id(s)) not in done}
    done.update(sets)
    if not sets:
        return sets, []
    late = bloom.contains(frequent, np.concatenate([*sets.values()]).view(np.int64))
    late = np.split(late, np.cumsum([len(s) for s in sets.values()])[:-1])
    return sets, [np.concatenate([np.flatnonzero(~x), np.flatnonzero(x)])[: _prefix_length(len(x))] for x in late]


def _uncounted(frequent):
    """The prefix shingles that lie beyond those counted first; the prefix of another set may hold them too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in (rows for whole in batches for rows in slices(whole, ROWS)):
            sets, places = _prefix_sets(batch, frequent.value, done)
            found = [s[at[at >= _looked_up(len(s))]] for s, at in zip(sets.values(), places)]
            yield pa.RecordBatch.from_pydict({"shingle": np.concatenate([*found, np.zeros(0, _U)]).view(np.int64)})

    return run


def _prefixes(frequent, repeated, buckets: int):
    """The prefix shingles of each set that another set may share, by bucket; a task sends those of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in (rows for whole in batches for rows in slices(whole, ROWS)):
            sets, places = _prefix_sets(batch, frequent.value, done)
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets.values()])
            shingles = np.concatenate([s[at] for s, at in zip(sets.values(), places)])
            owner = np.repeat(np.arange(len(sets)), [len(at) for at in places])
            hit = bloom.contains(repeated.value, shingles.view(np.int64))
            owner, shingles = owner[hit], shingles[hit]
            # One row, with one histogram, for all shingles of a set in a bucket.
            bucket = (mix(shingles) % _U(buckets)).astype(np.int64)
            order = np.lexsort((bucket, owner))
            owner, bucket, shingles = owner[order], bucket[order], shingles[order]
            first = np.flatnonzero(np.diff(owner * buckets + bucket, prepend=-1))
            bounds = np.append(first, len(owner)).astype(np.int32) * np.int32(8)
            histograms = pa.array([_histogram(s, n) for s, n in zip(sets.values(), _bins(sizes).tolist())], pa.binary())
            yield pa.RecordBatch.from_pydict({
                "bucket": bucket[first], "set": np.fromiter(sets, np.int64, len(sets))[owner[first]],
                "size": sizes[owner[first]].astype(np.int32), "histogram": histograms.take(pa.array(owner[first])),
                "shingles": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(shingles)]),
            })

    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``, many small groups at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        start = int(np.searchsorted(keys, keys[-1]))
        if start or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            done = [*held, batch.slice(0, start)]
            held = []
            yield pa.Table.from_batches(done)
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _enough(overlap: np.ndarray, size: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether an intersection is 80 % of the union or more."""
    return 9 * overlap >= 4 * (size + others)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect the sets of a bucket that share a prefix shingle and may be similar."""
    for table in _groups(batches, "bucket"):
        # Equal sets come from several tasks; one of each is enough.
        table = table.filter(pa.array((np.diff(table["bucket"], prepend=-1) != 0) | (np.diff(table["set"], prepend=0) != 0)))
        number, histograms = table["set"].to_numpy(), Histograms(table["size"].to_numpy().astype(np.int64), table["histogram"])
        shingles = table["shingles"].to_pylist()
        owner = np.repeat(np.arange(len(number)), [len(s) // 8 for s in shingles])
        key = np.frombuffer(b"".join(shingles), _U)
        del table, shingles
        order = np.argsort(key, kind="stable")
        key, owner, joined = key[order], owner[order], Joined(len(number))
        start, stop = (np.searchsorted(key, key, side) for side in ("left", "right"))
        firsts = np.unique(start)
        # Each row is compared with those after it that have its shingle, one distance at a time.
        rows, distance = np.arange(len(key)), 1
        while len(rows := rows[rows + distance < stop[rows]]):
            a, b = owner[rows], owner[rows + distance]
            apart = joined.root[a] != joined.root[b]
            a, b = np.divmod(np.unique(a[apart] * len(number) + b[apart]), len(number))
            near = histograms.may_be_similar(a, b)
            joined.link_all(a[near], b[near])
            if distance & (distance - 1) == 0:
                # Where all sets with a shingle are connected by now, there is nothing left to find.
                root = joined.root[owner]
                apart = np.minimum.reduceat(root, firsts) != np.maximum.reduceat(root, firsts)
                rows = rows[apart[np.searchsorted(firsts, start[rows])]]
            distance += 1
        if joined.links:
            a, b = np.array(joined.links).T
            yield pa.RecordBatch.from_pydict({"a": number[a], "b": number[b]})


def _chosen_sets(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in slices(whole, ROWS)):
            sets = {set_id(s): s for _, s in shingle_sets(batch)}
            numbers = np.fromiter(sets, np.int64, len(sets))
            hit = bloom.contains(wanted.value, numbers)
            yield pa.RecordBatch.from_pydict({
                "set": numbers[hit], "shingles": pa.array([s.tobytes() for s, h in zip(sets.values(), hit) if h], pa.binary()),
            })

    return run


class Joined:
    """Which of a task's sets are connected so far."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def link(self, a: int, b: int) -> None:
        if self.root[a] != self.root[b]:
            self.root[self.root == self.root[a]] = self.root[b]
            self.links.append((a, b))

    def link_all(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link many pairs at once."""
        new: dict[int, int] = {}

        def found(root: int) -> int:
            while root in new:
                new[root] = root = new.get(new[root], new[root])
            return root

        for x, y, p, q in zip(a.tolist(), b.tolist(), self.root[a].tolist(), self.root[b].tolist()):
            if (p := found(p)) != (q := found(q)):
                new[p] = q
                self.links.append((x, y))
        if new:
            now = np.arange(len(self.root))
            now[[*new]] = [found(p) for p in [*new]]
            self.root = now[self.root]


def join_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets that similar pairs connect.

    Sets are added from the smallest; each looks for smaller ones, whose
    intersection with it must reach four fifths of its size.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    tokens = np.concatenate([sets[i] for i in order])
    by_token = np.argsort(tokens, kind="stable")
    tokens = tokens[by_token]
    fresh = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    del tokens
    bounds = np.append(np.flatnonzero(fresh), len(fresh))
    postings = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[by_token]
    number = np.cumsum(fresh, dtype=np.int32) - np.int32(1)
    list_of = np.empty(len(fresh), np.int32)
    list_of[by_token] = number
    del by_token, fresh
    places = number * np.int64(len(sets))  # with the postings sorted, for binary search
    places += postings
    del number
    ends, own, joined = counts_to_bounds(sizes), np.diff(bounds), Joined(len(sets))
    for x in range(1, len(sets)):
        n = sizes[x]
        lists = list_of[ends[x] : ends[x + 1]].astype(np.int64)
        lists = lists[np.argsort(own[lists], kind="stable")]
        least = -(-4 * n // 5)
        short, long = lists[: n - least + 1], lists[n - least + 1 :]
        count = np.bincount(postings[ranges(bounds[short], bounds[short + 1])], minlength=len(sets))
        found = np.flatnonzero((count[:x] > 0) & (5 * sizes[:x] >= 4 * n) & (joined.root[:x] != joined.root[x]))
        if not len(found):
            continue
        if 8 * len(found) * len(long) < own[long].sum():
            keys = long[:, None] * len(sets) + found
            at = np.minimum(np.searchsorted(places, keys), len(places) - 1)
            overlap = count[found] + (places[at] == keys).sum(axis=0)
        else:
            overlap = (count + np.bincount(postings[ranges(bounds[long], bounds[long + 1])], minlength=len(sets)))[found]
        for y in found[_enough(overlap, n, sizes[found])].tolist():
            joined.link(x, y)
    return [(int(order[a]), int(order[b])) for a, b in joined.links]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _groups(batches, "meeting"):
        key, number = table["meeting"].to_numpy(), table["set"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), _U) for s in table["shingles"]]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])).tolist()
        pairs = [(a + i, b + i) for i, j in zip(start, [*start[1:], len(key)]) if j - i > 1 for a, b in join_sets(sets[i:j])]
        if pairs:
            a, b = np.array(pairs).T
            yield pa.RecordBatch.from_pydict({"a": number[a], "b": number[b]})


def _parts(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """``set`` and ``meeting``: two similar sets of a family share a meeting, and none is much larger than two parts.

    A part has ``PART`` sets and ``PART_SHINGLES`` shingles at most. Similar sets differ by a quarter in size
    at most. So a family above that is first cut into bands of sizes a little wider, of which only neighbours meet.
    """
    parts = F.floor(F.greatest(F.count(F.lit(1)) / PART, F.sum("n_shingles") / PART_SHINGLES) + 1).alias("parts")
    families = stored(families.withColumnRenamed("node", "set").join(sizes, "set"), "families")
    large = families.groupBy("root").agg(parts).where("parts > 1")
    band = F.floor(F.log(1.26, "n_shingles"))
    bands = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.array(band, band + 1))
    banded = families.join(large, "root", "left").select("set", "n_shingles", "root", F.explode(bands).alias("size"))
    banded = stored(banded.select("set", "n_shingles", F.xxhash64("root", "size").alias("band")), "bands")
    parts = banded.groupBy("band").agg(parts)
    own = F.pmod(F.xxhash64("set"), F.col("parts"))
    pairs = banded.join(parts, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return stored(pairs.select("set", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")), "meetings")


def near_duplicates(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included. A null text is without words; texts without words are linked
    with nothing, and so are rows without ``doc_id``.
    """
    sc, id_type = docs.sparkSession.sparkContext, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.select("text", "doc_id")
    counted = stored(
        texts.mapInArrow(_first_shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 1"), "shingles"
    )
    frequent = sc.broadcast(bloom.seen(counted.filter(F.col("n") > FREQUENT).select("shingle"), filter_bits))
    # Stored first, so that no task needs a second Python worker to fill the filter.
    uncounted = stored(texts.mapInArrow(_uncounted(frequent), "shingle long"), "uncounted")
    repeated = sc.broadcast(bloom.seen(counted.select("shingle").union(uncounted), filter_bits))
    buckets = max(64, counted.count() // BUCKET)
    prefixes = texts.mapInArrow(_prefixes(frequent, repeated, buckets), "bucket long, set long, size int, histogram binary, shingles binary")
    met = prefixes.repartition("bucket").sortWithinPartitions("bucket", "set").mapInArrow(_met, "a long, b long")
    own = stored(docs.mapInArrow(_sets, f"doc_id {id_type}, n_shingles long, set long"), "sets")
    sizes = own.filter("n_shingles > 0").groupBy("set").agg(F.first("n_shingles").alias("n_shingles"))
    members = _parts(connected_components(met), sizes)
    wanted = sc.broadcast(bloom.seen(members.select("set").distinct(), filter_bits))
    sets = texts.mapInArrow(_chosen_sets(wanted), "set long, shingles binary").groupBy("set").agg(F.first("shingles").alias("shingles"))
    groups = members.join(sets, "set").repartition("meeting").sortWithinPartitions("meeting")
    roots = connected_components(groups.mapInArrow(_links, "a long, b long"))

    classes = own.filter("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least"))
    classes = classes.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "root").select("set", "component_id")
    return own.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, filter_bits: int = bloom.DEFAULT_BITS) -> DataFrame:
    """The rows of ``docs`` with one document, the one with the smallest id, of each group; columns as they were."""
    found = near_duplicates(docs, filter_bits)
    dropped = stored(found.filter("doc_id <> component_id").select("doc_id", F.lit(True).alias("dropped")).distinct(), "dropped")
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return bloom.join_few(rows, dropped, filter_bits).filter("dropped is null").select("row.*")
