"""Token ids of whole texts under a vocabulary whose tokens mark the ends of words.

Such vocabularies drop white space and case, so a text's ids are those of its
white-space separated words, one after another. A task looks up the words it
has met before and merges all new words of a run of rows at once: each step
applies every word's best merge to flat arrays.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex

from tillstar.llm.bpe import CACHE, WHITE_SPACE, Merges
from tillstar.llm.hashing import counts_to_bounds

_PIECE = regex.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
_NONE = np.int32((1 << 31) - 1)


class WordEncoder:
    """Encodes texts word by word, many new words at a time."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, model = spec["model"]["vocab"], spec["model"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        alphabet = Merges.alphabet()
        self.inner, self.final = (np.array([ids[alphabet[b] + end] for b in range(256)], np.int32) for end in ("", suffix))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.whole = np.array([ids[a + b] for a, b in merges], np.int32)
        self.order = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.order]
        self.known: dict[bytes, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], _NONE)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word of the flat array ``symbols`` as far as it goes: ids and sizes."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), _NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            size = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            ended = best == _NONE
            if ended.any():
                done.append((owner[ended], symbols[ended]))
                owner, symbols, rank, best = (x[~ended] for x in (owner, symbols, rank, best))
            at = np.flatnonzero(rank == best)
            if not len(at):
                continue
            # Of a run of overlapping equal pairs, every other one merges, from the left.
            fresh = np.concatenate([[True], np.diff(at) > 1])
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.whole[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            owner, symbols, rank = owner[stay], symbols[stay], rank[stay]
            rank[at] = _NONE
            for left in (at, at[at > 0] - 1):
                left = left[left + 1 < len(owner)]
                left = left[owner[left] == owner[left + 1]]
                rank[left] = self._rank(symbols[left], symbols[left + 1])
        owner = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([s for _, s in done])[order] if done else np.zeros(0, np.int32)
        return ids, np.bincount(owner, minlength=len(sizes))

    def _learn(self, words: list[bytes]) -> None:
        """Find the ids of new words and keep them."""
        text = b"\n".join(words).decode()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        pieces = _PIECE.findall(text.lower())
        sizes = np.array([*map(len, pieces if text.isascii() else map(str.encode, pieces))], np.int64)
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        ends = np.cumsum(sizes) - 1
        gap = np.zeros(len(sizes), bool)
        gap[sizes == 1] = data[ends[sizes == 1]] == 10
        symbols = self.inner[data]
        symbols[ends] = self.final[data[ends]]
        ids, counts = self.merge(symbols[~np.repeat(gap, sizes)], sizes[~gap])
        per_word = np.bincount(np.cumsum(gap)[~gap], counts, len(words)).astype(np.int64)
        packed, bounds = ids.tobytes(), (4 * counts_to_bounds(per_word)).tolist()
        self.known.update((w, packed[a:b]) for w, a, b in zip(words, bounds, bounds[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [t.encode().split() for t in texts]
        if len(self.known) > CACHE:
            self.known.clear()
        fresh = set().union(*split).difference(self.known)
        met = [s.encode() for s in self.special if any(s in t for t in texts)]
        marked = [w for w in fresh if any(s in w for s in met)] if met else []
        fresh.difference_update(marked)
        if fresh:
            self._learn(list(fresh))
        for word in marked:
            parts = [p for p in self.split.split(word.decode()) if p]
            ids = (np.int32(self.special[p]).tobytes() if p in self.special else self.encode([p])[0].tobytes() for p in parts)
            self.known[word] = b"".join(ids)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
