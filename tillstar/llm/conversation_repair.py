"""The cheapest repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A whole conversation is an optional system turn and then pairs of a user and an
assistant turn; it may also be empty. Turns are kept, deleted, given another role,
or inserted without text, at the costs below. Blank and repeated turns must
go. Of the cheapest repairs the one whose audit (the edits' initials, in order)
comes first in ASCII order is taken.

A conversation needs four states: nothing yet, after the system turn, after a
user turn, after an assistant turn. Any stretch of turns is summed up by its cost
from each state to each state. Stretches are joined two by two; where two meet,
the costs up to that turn and those from there on name the state in which the
cheapest repair crosses, and equal costs are settled by the order of the audits.
Both halves are then repaired on their own, between known states. Long
conversations are worked through in blocks, of which only the sums are kept at
first, so the space needed stays in proportion to the turns of one block.

The audit of a conversation is one value with a letter for each turn, so the
search for it gathers some 20 bytes for each turn of a conversation in one
place. Texts are never gathered: :func:`repaired_turns` streams through them.

Turns go by ``turn`` (nulls first); those that share one go by a hash of role and
text. Null roles and texts count as blank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hashing import counts_to_bounds
from tillstar.llm.storage import stored

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SPACE = "\t\n\x0b\x0c\r "
#: Turns that are worked on at once.
BLOCK = 1 << 16
INITIALS = "sua"
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a role's turn, by the state before it; other moves don't exist.
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: What a turn may be: fine, cut off, or bound to go.
FINE, TRUNCATED, GONE = range(3)
_NEVER = 1 << 40


def _inserted(state: int) -> int:
    """The state after one inserted turn: only one role fits."""
    return ASSISTANT if state == USER else USER


def _turn_repairs() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cost, and place in the list of all edit texts, for each kind of turn and states before and after it."""
    best: dict[tuple[int, int, int], tuple[int, str]] = {}
    for kind in range(4 * 3):
        initial, fault = (INITIALS + " ")[kind // 3], kind % 3
        for before in range(4):
            state, cost = before, 0
            for inserts in ("", "I", "II"):
                options = [(state, DELETE, "D")]
                if fault != GONE:
                    extra = CUT_OFF * (fault == TRUNCATED)
                    options += [(MOVES[state, initial], extra, "K")] if (state, initial) in MOVES else []
                    options += [(_inserted(state), REROLE + extra, "R")]
                for after, own, letter in options:
                    key = (kind, before, after)
                    best[key] = min(best.get(key, (_NEVER, "")), (cost + own, inserts + letter))
                state, cost = _inserted(state), cost + INSERT
    texts = sorted({text for _, text in best.values()})
    costs, edits = np.full((12, 4, 4), _NEVER), np.zeros((12, 4, 4), np.int64)
    for key, (cost, text) in best.items():
        costs[key], edits[key] = cost, texts.index(text)
    return costs, edits, texts


COSTS, EDITS, EDIT_TEXTS = _turn_repairs()
#: What still has to be inserted after the last turn, by state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


class Stretches(NamedTuple):
    """For each stretch of turns: cost from state to state, and the order of their audits among those from one state."""

    cost: np.ndarray
    order: np.ndarray


def _ranked(keys: np.ndarray) -> np.ndarray:
    return np.argsort(np.argsort(keys, axis=-1, kind="stable"), axis=-1)


#: No turns at all: every state stays as it is.
_NOTHING = Stretches(np.where(np.eye(4, dtype=bool), 0, _NEVER)[None], np.zeros((1, 4, 4), np.int64))


def _join(left: Stretches, right: Stretches) -> tuple[Stretches, np.ndarray]:
    """Stretches made of two each, and the state in which their cheapest repairs cross."""
    total = left.cost[:, :, :, None] + right.cost[:, None, :, :]
    # Axes: stretch, state before, state between, state after. Audits up to different states between differ.
    middle = (total * 4 + left.order[:, :, :, None]).argmin(axis=2)
    cost = np.minimum(np.take_along_axis(total, middle[:, :, None, :], 2)[:, :, 0], _NEVER)
    first = np.take_along_axis(left.order, middle, 2)
    second = np.take_along_axis(right.order, middle, 1)
    return Stretches(cost, _ranked(first * 4 + second)), middle


class Tree(NamedTuple):
    """All stretches that were joined, from single turns up to whole groups of turns."""

    root: Stretches
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def build(leaves: Stretches, bounds: np.ndarray) -> Tree:
    """Join the stretches of each group (between two ``bounds``) until one is left; an empty group has the empty stretch."""
    # The last stretch is the empty one; it stands in where a partner is missing.
    held, levels, nothing = leaves, [], len(leaves.cost)
    sizes = np.diff(bounds)
    while True:
        parents = np.maximum((sizes + 1) // 2, 1)
        own = counts_to_bounds(parents)
        place = 2 * (np.arange(own[-1]) - np.repeat(own[:-1], parents)) + np.repeat(bounds[:-1], parents)
        end = np.repeat(bounds[1:], parents)
        left, right = np.where(place < end, place, nothing), np.where(place + 1 < end, place + 1, nothing)
        padded = Stretches(*(np.concatenate([x, y]) for x, y in zip(held, _NOTHING)))
        held, middle = _join(Stretches(*(x[left] for x in padded)), Stretches(*(x[right] for x in padded)))
        levels.append((left, right, middle))
        if parents.max(initial=1) == 1:
            return Tree(held, levels)
        sizes, bounds, nothing = parents, own, len(held.cost)


def states(tree: Tree, before: np.ndarray, after: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """States before and after every leaf, for groups that start and end in the given states."""
    for k, (left, right, middle) in reversed([*enumerate(tree.levels)]):
        crossing = middle[np.arange(len(middle)), before, after]
        size = (len(tree.levels[k - 1][0]) if k else leaves) + 1
        ends = np.zeros((2, size), np.int64)
        ends[:, left], ends[:, right] = (before, crossing), (crossing, after)
        before, after = ends[:, :-1]
    return before, after


def _leaves(kinds: np.ndarray) -> Stretches:
    return Stretches(COSTS[kinds], _ranked(EDITS[kinds]))


def _last_state(root: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """The state after the last turn of each conversation, and the cost of its repair."""
    total = root.cost[:, START] + [INSERT * len(ENDINGS[s]) for s in range(4)]
    last = (total * 4 + root.order[:, START]).argmin(axis=1)
    return last, total[np.arange(len(last)), last]


def audits(kinds: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The audit and cost of each conversation; ``kinds`` says what each turn is (role and fault)."""
    long = len(kinds) > BLOCK
    # Conversations are short but for those that come here alone, which are cut into blocks.
    cuts = np.append(np.arange(0, len(kinds), BLOCK), len(kinds)) if long else bounds
    spans = [*zip(cuts[:-1], cuts[1:])] if long else [(0, len(kinds))]
    if long:
        roots = [build(_leaves(kinds[a:b]), np.array([0, b - a])).root for a, b in spans]
        whole = build(Stretches(*map(np.concatenate, zip(*roots))), np.array([0, len(roots)]))
        last, cost = _last_state(whole.root)
        befores, afters = states(whole, np.full(1, START), last, len(roots))
    edits = []
    for k, (a, b) in enumerate(spans):
        leaves = _leaves(kinds[a:b])
        tree = build(leaves, np.array([0, b - a]) if long else bounds)
        if long:
            before, after = befores[k : k + 1], afters[k : k + 1]
        else:
            last, cost = _last_state(tree.root)
            before, after = np.full(len(last), START), last
        before, after = states(tree, before, after, b - a)
        edits += [EDIT_TEXTS[e] for e in EDITS[kinds[a:b], before, after].tolist()]
    return ["".join(edits[a:b]) + ENDINGS[s] for a, b, s in zip(bounds.tolist(), bounds[1:].tolist(), last.tolist())], cost


def _groups(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive conversations with up to ``BLOCK`` turns together; a longer one is alone."""
    first = 0
    while first < len(bounds) - 1:
        stop = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK, "right")) - 1)
        yield first, stop
        first = stop


def _diagnose(turns: pa.ListArray) -> dict[str, np.ndarray | list[str]]:
    """Faults and repair of each conversation, from its turns in order."""
    offsets = turns.offsets.to_numpy().astype(np.int64)
    bounds, rows = offsets - offsets[0], turns.flatten()
    turn, role = rows.field("turn"), rows.field("role").to_numpy()
    fault, key = rows.field("fault").to_numpy(), rows.field("key").to_numpy()
    sizes, n = np.diff(bounds), len(bounds) - 1
    owner = np.repeat(np.arange(n), sizes)
    order = np.lexsort((np.arange(len(key)), key, owner))
    repeated = np.zeros(len(key), bool)
    repeated[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    blank = fault == GONE
    repeated &= ~blank
    truncated = (fault == TRUNCATED) & ~repeated
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    legal = np.isin(role[pair] * 4 + role[pair + 1], [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")])
    numbered = np.flatnonzero(turn.is_valid().to_numpy(zero_copy_only=False))
    number, of = turn.take(pa.array(numbered)).to_numpy(), owner[numbered]
    fresh = np.concatenate([[True], (np.diff(number) != 0) | (np.diff(of) != 0)])[: len(number)]
    steps = np.where(fresh[1:] & (of[1:] == of[:-1]), np.diff(number) - 1, 0)
    audit, cost = [], [np.zeros(0, np.int64)]
    kinds = role * 3 + np.where(blank | repeated, GONE, np.where(truncated, TRUNCATED, FINE))
    for first, stop in _groups(bounds):
        texts, costs = audits(kinds[bounds[first] : bounds[stop]], bounds[first : stop + 1] - bounds[first])
        audit += texts
        cost.append(costs)
    gaps = np.zeros(n, np.int64)
    np.add.at(gaps, of[1:], steps)
    counted = {"blank": owner[blank], "duplicate": owner[repeated], "truncated": owner[truncated], "illegal": owner[pair[~legal]]}
    return {"gaps": gaps, **{k: np.bincount(of, minlength=n) for k, of in counted.items()}, "cost": np.concatenate(cost), "audit": audit}


def _judged(turns: DataFrame) -> DataFrame:
    """Each turn with what its repair depends on, and the key that orders turns and tells repeated ones."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", GONE).when(end.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    number = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left(role, F.lit(1))), F.lit(0)), F.lit(len(INITIALS) + 1)) - 1
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("key"),
        F.when(role == "", len(INITIALS)).otherwise(number).cast("long").alias("role_number"), fault.cast("long").alias("fault"),
        role.alias("role"), text.alias("text"),
    )


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    the turns that are ``blank``, ``duplicate`` (role and text as in an earlier one) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end), the ``illegal`` pairs of
    neighbouring roles, and ``cost`` and ``audit`` of the repair.
    """
    judged = _judged(turns)
    facts = F.struct("turn", "key", F.col("role_number").alias("role"), "fault")
    held = judged.groupBy("conv_id").agg(F.sort_array(F.collect_list(facts)).alias("turns"))
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), **_diagnose(batch.column("turns"))})

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return held.mapInArrow(run, f"conv_id {id_type}, {', '.join(f'{c} long' for c in names)}, audit string")


class _Writer:
    """Applies each conversation's audit to its turns, one at a time."""

    def __init__(self):
        self.conversation, self.edits, self.state, self.place = None, iter(""), START, 0
        self.out: list[tuple] = []

    def begin(self, conversation, audit: str) -> None:
        """Finish the conversation before and start this one."""
        self.insert()
        self.conversation, self.edits, self.state, self.place = conversation, iter(audit), START, 0

    def put(self, role: str, text: str) -> None:
        self.state = MOVES[self.state, role[0]]
        self.out.append((self.conversation, self.place, role, text))
        self.place += 1

    def fitting(self) -> str:
        return "assistant" if self.state == USER else "user"

    def insert(self) -> str:
        """Make the insertions that come next; returns the edit after them, if any."""
        while (edit := next(self.edits, "")) == "I":
            self.put(self.fitting(), "")
        return edit

    def turn(self, role: str, text: str) -> None:
        edit = self.insert()
        if edit != "D":
            self.put(self.fitting() if edit == "R" else role, text)

    def written(self, schema: pa.Schema) -> pa.RecordBatch:
        """The turns written since the last call."""
        done, self.out = self.out, []
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], schema.field(k).type) for k in range(4)], schema=schema)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from turns that follow their conversation's audit."""
    writer, schema = _Writer(), None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        for conversation, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                writer.begin(conversation, audit)
            else:
                writer.turn(role, text)
        yield writer.written(schema)
    if schema is not None:
        writer.insert()
        yield writer.written(schema)


def repaired_turns(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``role`` and ``text`` of all turns after the repair.

    ``diagnosed`` is the result of :func:`diagnose`. The turns of a conversation
    lie in one partition, in order.
    """
    rows = _judged(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "key", "role", "text")
    empty = F.lit(None)
    plans = diagnosed.select(
        "conv_id", "audit", empty.cast("long").alias("turn"), empty.cast("long").alias("key"), empty.cast("string").alias("role"),
        empty.cast("string").alias("text"))
    both = plans.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "key")
    return both.mapInArrow(_rewrite, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation, read turn by turn."""
    current, state = None, None
    for batch in batches:
        done: list[tuple] = []
        for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                done += [(current, state.hexdigest())] if state else []
                current, state = conversation, hashlib.sha256()
            state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digests(done, batch)
        last = batch
    if state:
        yield _digests([(current, state.hexdigest())], last)


def _digests(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    ids = pa.array([c for c, _ in done], like.schema.field("conv_id").type)
    return pa.RecordBatch.from_pydict({"conv_id": ids, "repaired_sha256": pa.array([d for _, d in done], pa.string())})


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`diagnose` for every ``conv_id`` in ``conversations``, with a digest of the repaired text.

    The digest is that of the lines ``role:text``, joined by newlines. A conversation
    without turns has no faults, an empty audit and the digest of nothing.
    """
    diagnosed = stored(diagnose(turns), "diagnosed")
    digests = repaired_turns(turns, diagnosed).mapInArrow(_digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    every = conversations.select("conv_id").distinct().join(diagnosed, "conv_id", "left").join(digests, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in diagnosed.columns[1:-1]]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return every.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
