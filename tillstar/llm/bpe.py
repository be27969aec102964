"""Byte-pair encoding by dynamic programming over a text's prefixes, and decoding.

The encoding of every prefix of a word ends in one certain token. For each
position, an automaton over the vocabulary names the tokens that end there;
the right one is the token that is compatible with the last token of the
prefix before it, that is, whose pair byte-pair merging would leave as it is.
Following the last tokens back from the end gives the exact ids, without
replaying merges.

A vocabulary comes as the JSON text of a ``tokenizers`` file with a
byte-level BPE model. Tasks build the tables once and keep the ids of words
met before, up to ``CACHE`` words.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CACHE = 300_000
_NEVER = 1 << 60
#: Stands for the last token of the empty prefix.
_START = 1 << 30
#: Marks the end of a word in vocabularies whose tokens tell it; no byte maps to it.
_END = "\u0100"

#: Unicode's white space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)
_CHUNKS = regex.compile(rf" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
#: A space beside other white space or an end of the text: words can't be cut at single spaces.
_IRREGULAR = regex.compile(rf"^ | $| [{WHITE_SPACE}]|[{WHITE_SPACE}] ")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Finds the ids of single words under one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, alphabet = spec["model"], _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self.end = _END if suffix else ""

        def plain(token: str) -> str:
            marked = bool(suffix) and token.endswith(suffix)
            body = token[: len(token) - len(suffix)] if marked else token
            return "".join(chr(alphabet[c]) for c in body) + (_END if marked else "")

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {token: i for token, i in model["vocab"].items() if token not in self.special}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.text = [""] * size
        for token, i in ids.items():
            self.text[i] = plain(token)
        self.size = [len(t) for t in self.text]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank.setdefault(pair, rank)
            parts.setdefault(whole, (*pair, rank))
        self.last_pieces, self.first_pieces = [self._edge(i, parts, 1) for i in range(size)], [self._edge(i, parts, 0) for i in range(size)]
        self.fits: dict[tuple[int, int], bool] = {}
        whole: dict[int, bool] = {}
        for i in sorted(ids.values(), key=lambda i: parts.get(i, (0, 0, -1))[2]):
            left, right, rank = parts.get(i, (0, 0, -1))
            whole[i] = rank < 0 or (whole[left] and whole[right] and self._joined_at(left, right) == rank)
        self.matches = ahocorasick.Automaton()
        for i in ids.values():
            if whole[i] and self.text[i]:
                self.matches.add_word(self.text[i], i)
        self.matches.make_automaton()

    @staticmethod
    def alphabet() -> list[str]:
        """The vocabulary's character for each byte."""
        return [c for c, _ in sorted(_byte_alphabet().items(), key=lambda x: x[1])]

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """Pieces at one edge of a token, smallest first, each with the rank of the merge that swallows it."""
        edge = [(token, _NEVER)]
        while token in parts:
            rank = parts[token][2]
            token = parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def _joined_at(self, left: int, right: int) -> int:
        """Rank of the first merge across the border of two tokens that lie side by side."""
        a, b, i, j = self.last_pieces[left], self.first_pieces[right], 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.rank.get((x, y), _NEVER)
            if across < x_until and across <= y_until:
                return across
            if x_until == y_until == _NEVER:
                return _NEVER
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens apart."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 4 * CACHE:
                self.fits.clear()
            known = self.fits[left, right] = self._joined_at(left, right) == _NEVER
        return known

    def word(self, raw: bytes) -> list[int]:
        """Ids of one word: for each prefix its last token, then back from the end."""
        text = raw.decode("latin-1") + self.end
        # Indexed by the last position of a prefix; -1 is the empty one, at the end of the list.
        last = [-1] * len(text) + [_START]
        fits, size = self.fits, self.size
        for at, token in self.matches.iter(text):
            if last[at] < 0:
                before = last[at - size[token]]
                if before == _START:
                    last[at] = token
                elif before >= 0:
                    known = fits.get((before, token))
                    if self.compatible(before, token) if known is None else known:
                        last[at] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(token := last[at])
            at -= size[token]
        return ids[::-1]


class _Known(dict):
    """Ids of pieces of text, as packed integers, found when first asked for."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, piece) -> bytes:
        if len(self) >= CACHE:
            self.clear()
        ids = self.find(piece)
        self[piece] = ids
        return ids


class ByteLevelEncoder:
    """Encodes and decodes with a vocabulary that marks spaces, not ends of words."""

    def __init__(self, vocabulary: str):
        self.merges = Merges(vocabulary)
        words = self.merges.word

        def ids(piece: str) -> bytes:
            return array("i", words(piece.encode())).tobytes()

        def known(piece: str) -> bytes:
            """Ids of a part of a chunk; the word in ``word,`` is looked up like any other."""
            if piece[0] == " " and piece[1:].isalpha():
                return self.after_space[piece[1:]]
            return self.chunks[piece] if piece.isalpha() else ids(piece)

        def pieces(chunk: str) -> bytes:
            if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()) or len(chunk) == 1:
                return ids(chunk)
            return b"".join(map(known, _PIECES.findall(chunk)))

        self.after_space = _Known(lambda chunk: pieces(" " + chunk))
        self.chunks = _Known(pieces)
        special = self.merges.special
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _ordinary(self, text: str) -> bytes:
        if _IRREGULAR.search(text):
            return b"".join(map(self.chunks.__getitem__, _CHUNKS.findall(text)))
        first, *rest = text.split(" ")
        return self.chunks[first] + b"".join(map(self.after_space.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if self.special is None or "<" not in text:
            return np.frombuffer(self._ordinary(text), np.int32)
        special = self.merges.special
        parts = (np.int32(special[p]).tobytes() if p in special else self._ordinary(p) for p in self.special.split(text) if p)
        return np.frombuffer(b"".join(parts), np.int32)


class ByteLevelDecoder:
    """Texts from ids; needs no more than the bytes of each token."""

    def __init__(self, vocabulary: str):
        spec, alphabet = json.loads(vocabulary), _byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bytes.update((i, content.encode()) for content, i in special.items())

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_built: dict[tuple[type, str], object] = {}


def in_task(kind: type, vocabulary: str):
    """The encoder of a vocabulary, built once in each Python worker."""
    key = (kind, vocabulary)
    if key not in _built:
        _built[key] = kind(vocabulary)
    return _built[key]


def lists(parts: list[np.ndarray]) -> pa.Array:
    """An Arrow list column with one integer array for each row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*parts, np.zeros(0, np.int32)]), pa.int32()))


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each row's whole text; a null text has none.

    The vocabulary file is read by the driver and has a few MB.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = in_task(ByteLevelEncoder, vocabulary.value)
        for batch in batches:
            for rows in slices(batch):
                ids = [encoder.encode(x.as_py()) for x in rows.column(1)]
                yield pa.RecordBatch.from_arrays([rows.column(0), lists(ids)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """All columns of ``tokens`` but ``ids``, and the ``text`` that the ids stand for."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = tokens.sparkSession.sparkContext.broadcast(f.read())
    others = tokens.drop("ids", "text")
    names = others.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = in_task(ByteLevelDecoder, vocabulary.value)
        for batch in batches:
            for rows in slices(batch):
                texts = [decoder.decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in rows.column("ids")]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])

    schema = StructType([*others.schema, StructField("text", StringType())])
    return tokens.select(*names, "ids").mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in short runs of rows, so that what a task makes of it stays small."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
