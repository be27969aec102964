"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import numpy as np

from tillstar.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns: list[tuple[str, str]]) -> dict:
    """Faults and the cheapest repair, by trying every edit in every state."""
    seen, faults = set(), []
    for role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    grammar = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(k: int, last: str, room: int) -> tuple[int, str, tuple]:
        options = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        if room:
            for role in ("user", "assistant"):
                if role[0] in grammar[last]:
                    cost, audit, text = best(k, role[0], room - 1)
                    options.append((cost + 2, "I" + audit, ((role, ""), *text)))
        if k < len(turns):
            cost, audit, text = best(k + 1, last, 3)
            options.append((cost + 3, "D" + audit, text))
            if faults[k] not in ("blank", "duplicate"):
                for edit, price, role in (("K", 0, turns[k][0]), ("R", 2, "user"), ("R", 2, "assistant")):
                    if role[:1] and role[0] in grammar[last]:
                        cost, audit, text = best(k + 1, role[0], 3)
                        options.append((cost + price + (faults[k] == "truncated"), edit + audit, ((role, turns[k][1]), *text)))
        return min(options) if options else (10**6, "", ())

    cost, audit, text = best(0, "", 3)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return {
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")}, "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in text).encode()).hexdigest(),
    }


def made_up_turns() -> dict[int, list[tuple[int | None, str | None, str | None]]]:
    """Chat turns invented for this test, with lost, repeated, blank and mislabelled ones."""
    chance = random.Random(4)
    texts = ["Hi.", "Why?", "So it is", " \t", "", None, "Yes!\n", "é… no", "Well. "]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    found = {}
    for i in range(400):
        numbers = sorted(chance.sample(range(-3, 25), chance.randint(1, 9)))
        found[i] = [(n, chance.choice(roles[: chance.choice([4, 5, 8])]), chance.choice(texts) if chance.random() < 0.5 else f"t{n}.") for n in numbers]
        if chance.random() < 0.2:
            found[i][0] = (None, *found[i][0][1:])
    found[1000] = [(k, "user" if k % 7 else "assistant", f"{k}{'.' * (k % 5 > 0)}") for k in range(150)]
    return found


def test_repairs_equal_those_of_a_plain_search(spark):
    conversations = made_up_turns()
    expected = {}
    for i, turns in conversations.items():
        numbers = [t for t, *_ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        expected[i] = {"gaps": gaps, **plain_repair([(" " if r is None else r, " " if t is None else t) for _, r, t in turns])}
    table = [(i, *t) for i, turns in conversations.items() for t in turns]
    random.Random(1).shuffle(table)
    every = spark.createDataFrame([(i,) for i in [*conversations, 5000, 5000]], "conv_id long")
    found = conversation_repair.repair_report(spark.createDataFrame(table, SCHEMA).repartition(3), every)
    got = {r.conv_id: r.asDict() for r in found.collect()}
    assert got.pop(5000) == {"conv_id": 5000, "gaps": 0, **plain_repair([])}
    assert got == {i: {"conv_id": i, **e} for i, e in expected.items()}


def test_blocks_do_not_change_long_repairs(monkeypatch):
    chance = np.random.default_rng(3)
    kinds = [chance.integers(0, 12, n) for n in (9, 64, 65, 1000)]
    whole = [conversation_repair.audits(k, np.array([0, len(k)])) for k in kinds]
    monkeypatch.setattr(conversation_repair, "BLOCK", 8)
    assert [conversation_repair.audits(k, np.array([0, len(k)])) for k in kinds] == whole


def test_no_conversations_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(empty, empty).collect() == []


def test_repaired_turns_keep_order_and_text(spark):
    # Made-up chat: the system turn is kept, the second user turn gets an empty answer before it.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "One?"), (1, 2, "user", "Two?"), (1, 3, "assistant", "Both.")]
    df = spark.createDataFrame(turns, SCHEMA)
    found = conversation_repair.repaired_turns(df, conversation_repair.diagnose(df)).orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in found] == [
        (0, "system", "Be brief."), (1, "user", "One?"), (2, "assistant", ""), (3, "user", "Two?"), (4, "assistant", "Both.")]
