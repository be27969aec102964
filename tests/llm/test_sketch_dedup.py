"""Near copies by sketches against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tillstar.llm import sketch_dedup

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def made_up_texts() -> dict[int, str | None]:
    """Families of changed copies, short texts, chains of similar texts and odd ones."""
    chance = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]

    def prose(n: int) -> list[str]:
        return chance.choices(vocabulary, k=n)

    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "two one", "a b a b a", "A b\ta", "x " * 300]
    for _ in range(25):
        base = prose(chance.choice([6, 12, 30, 60, 200, 900]))
        for _ in range(chance.randint(1, 9)):
            copy = list(base)
            for _ in range(chance.randint(0, max(len(base) // 12, 1))):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts.append(" ".join(copy))
    chain = prose(120)
    for _ in range(40):
        chain = [*chain[6:], *prose(6)]
        texts.append(" ".join(chain))
    texts += [" ".join([*prose(60), *base]) for _ in range(5)] + [" ".join(prose(30_000))]
    order = list(range(len(texts)))
    chance.shuffle(order)
    return {3 * i: texts[i] for i in order}


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for i, text in texts.items():
        found = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = frozenset(zip(found, found[1:])) if len(found) > 1 else frozenset(found)
    linked = {i: [j for j in sets if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])] for i in sets}
    least = {}
    for i in sorted(sets):
        queue = [] if i in least else [i]
        while queue:
            if (j := queue.pop()) not in least:
                least[j] = i
                queue += linked[j]
    return {i: (len(sets[i]), least.get(i, i), least.get(i, i) == i) for i in sets}


@pytest.mark.parametrize("part", [512, 2])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(sketch_dedup, "PART", part)
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items()], SCHEMA).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in sketch_dedup.near_duplicates(docs.unionByName(docs.limit(5))).collect()}
    expected = components(texts)
    assert got == expected
    assert 30 < len({c for _, c, _ in expected.values()}) < len(texts) - 50


def test_no_documents_have_no_near_copies(spark):
    assert sketch_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_documents_of_similar_size_are_compared_with_the_first(spark):
    lists = spark.createDataFrame([(1, s, size, 1, 100) for s, size in enumerate((100, 80, 79, 125, 126), 1)], "value long, set long, size long, first long, first_size long")
    assert sorted(map(tuple, sketch_dedup.first_pairs(lists.union(lists)).collect())) == [(1, 2), (1, 4)]


def runs(*sets: set[int]) -> list[set[int]]:
    keys, owner = sketch_dedup.sketch_runs([np.array(sorted(s), np.uint64).tobytes() for s in sets])
    return [set(keys[owner == i].tolist()) for i in range(len(sets))]


def test_small_sets_that_are_similar_share_a_run():
    for n in range(5, 25):
        whole = set(range(10, 10 + n))
        for missing in combinations(whole, n // 5) if n < 20 else [(13, 17, 21, 25)]:
            for cut in range(len(missing) + 1):
                a, b = runs(whole - {*missing[:cut]}, whole - {*missing[cut:]})
                assert a & b, (n, missing, cut)


def test_documents_are_not_listed_together_for_common_word_pairs():
    common = set(range(0, 640, 20))
    a, b = runs(common | {v + 5 for v in common}, common | {v + 7 for v in common})
    assert len(a) == len(b) == 62 and not a & b
