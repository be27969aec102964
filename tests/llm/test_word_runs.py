"""Repetitive runs against a search of every period at every word, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tillstar.llm import word_runs
from tillstar.llm.hashing import counts_to_bounds

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every period is tried on its own; a stretch counts for the smallest one it has."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        k = 0
        while k + q < len(words):
            stop = k
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop > k and stop + q - k >= max(24, 3 * q):
                found.setdefault((k, stop + q - k), q)
            k = stop + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(chance: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(chance.randint(0, 5)):
        phrase = [chance.randint(0, 3) for _ in range(chance.randint(1, 14))]
        words += phrase * chance.randint(1, 9) + phrase[: chance.randint(0, len(phrase))]
        words += [chance.randint(0, 40) for _ in range(chance.randint(0, 10))]
    return words


def test_runs_equal_those_of_a_plain_search():
    chance = random.Random(2)
    documents = [made_up_words(chance) for _ in range(1500)]
    documents += [[], [7], [1] * 23, [1] * 24, [bin(i).count("1") % 2 for i in range(3000)], ([1] * 30 + [2]) * 5]
    found = word_runs.find_runs(np.array(sum(documents, []), np.uint64), counts_to_bounds([*map(len, documents)]))
    expected, base = [], 0
    for words in documents:
        expected += [(base + s, n, q) for s, n, q in plain_runs(words)]
        base += len(words)
    assert [*zip(*(x.tolist() for x in found))] == expected and len(expected) > 500


def test_summary_of_documents(spark):
    rose = "a rose is\n" * 9
    texts = [None, "", " \t\n", "one", rose, f"é {rose} x {rose}", "no  no\tno " * 30 + "yes", "b a " * 13 + "c " * 26, "w " * 70_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, rose])], "doc_id long, text string, runs string")
    got = {r.doc_id: tuple(r)[1:] for r in word_runs.summarise_runs(word_runs.collapse_runs(docs)).collect()}
    for i, text in enumerate([*texts, rose]):
        words = WORDS.findall(text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 70_000, 1)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        digests = ("".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for k, w in enumerate(words) if k not in gone))
        exponent = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert got[i] == (len(runs), *exponent, *(hashlib.sha256(d.encode()).hexdigest() for d in digests))


def test_no_documents_give_no_runs(spark):
    assert word_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
