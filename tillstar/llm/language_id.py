"""Language identification by averaged subword embeddings.

Every run of three and of four bytes is hashed to one of ``BUCKETS`` embeddings
(A-Z as a-z, all other ASCII characters alike); a text is the average of its
embeddings, and a linear softmax on that gives the languages' probabilities.
Both layers are trained together by stochastic gradient descent. A part of the
sample is left out of the training to calibrate the probabilities with a
temperature, and to find the least probability at which ``PRECISION`` of the
answers are right; answers below it are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hashing import FOLDED_VALUE, Block, mix, text_blocks
from tillstar.llm.learning import labelled_sample

BUCKETS = 1 << 16
SIZE = 16
EPOCHS = 4
RATE = 0.2
PRECISION = 0.99
UNKNOWN = "und"
_U = np.uint64

_value = FOLDED_VALUE.copy()
_value[[b for b in range(128) if not chr(b).isalpha()]] = FOLDED_VALUE[32]


def subwords(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a block's subwords, and each document's bounds among them."""
    v = _value[block.data]
    pairs = v[:-1] * _U(3) + v[1:] if len(v) > 1 else v[:0]
    threes = pairs[:-1] * _U(5) + v[2:] if len(v) > 2 else v[:0]
    fours = threes[:-1] * _U(7) + v[3:] if len(v) > 3 else v[:0]
    both = np.zeros((len(v), 2), np.int64)
    for i, grams in enumerate((threes, fours)):
        both[: len(grams), i] = mix(grams) >> _U(48)
    return both.reshape(-1), 2 * block.bounds


def _texts_block(texts: list[str]) -> Iterator[Block]:
    return text_blocks(pa.array(texts, pa.large_string()), 1)


class Model(NamedTuple):
    languages: list[str]
    votes: np.ndarray  # each bucket's embedding times the output layer
    bias: np.ndarray
    least: float

    def probabilities(self, block: Block) -> np.ndarray:
        """A row of probabilities for each document of the block."""
        buckets, bounds = subwords(block)
        sums = np.zeros((len(block), len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            sums[filled] = np.add.reduceat(self.votes[buckets], bounds[filled], axis=0)
        return _softmax(sums / np.maximum(np.diff(bounds), 1)[:, None] + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(sample: list[tuple[str, str]], seed: int = 1) -> Model:
    """Fit the model to texts and their languages."""
    languages = sorted({label for _, label in sample})
    chance = np.random.default_rng(seed)
    embeddings = chance.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    output, bias = np.zeros((SIZE, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    rows = []
    for (text, label), block in zip(sample, _texts_block([t for t, _ in sample])):
        found, counts = np.unique(subwords(block)[0], return_counts=True)
        rows.append((found, (counts / max(counts.sum(), 1)).astype(np.float32), languages.index(label)))
    checked, learned = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in chance.permutation(len(learned)):
            found, weights, label = learned[i]
            average = weights @ embeddings[found]
            error = _softmax(average @ output + bias)
            error[label] -= 1
            step = rate * (output @ error)
            output -= rate * np.outer(average, error)
            bias -= rate * error
            # Scaled so that the text's average moves by one step, however many subwords it has.
            embeddings[found] -= (weights / max(weights @ weights, 1e-12))[:, None] * step
    scores = np.array([w @ embeddings[f] @ output + bias for f, w, _ in checked]).reshape(-1, len(languages))
    labels = np.array([label for *_, label in checked], int)

    def loss(t: float) -> float:
        return -np.log(_softmax(scores * t)[np.arange(len(labels)), labels] + 1e-12).sum()

    scale = min((2.0**k for k in np.arange(-3, 3.25, 0.25)), key=loss)
    sure = _softmax(scores * scale)
    order = np.argsort(-sure.max(axis=1)) if len(labels) else np.zeros(0, int)
    right = np.cumsum((sure.argmax(axis=1) == labels)[order]) / np.arange(1, len(labels) + 1) if len(labels) else order
    precise = np.flatnonzero(right >= PRECISION)
    least = float(sure.max(axis=1)[order[precise[-1]]]) if len(precise) else 1.0
    return Model(languages, (embeddings @ output * scale).astype(np.float32), bias * scale, least)


def identify(docs: DataFrame, sample_rows: int = 3000) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``, learned from its own ``lang``.

    A null text and one without any letter is ``und`` with score 0, as is
    every text if there is nothing to learn from.
    """
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), sample_rows)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(train(sample) if sample else None)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if model.value is not None:
                for block in text_blocks(batch.column("text")):
                    p = model.value.probabilities(block)
                    rows = slice(block.first, block.first + len(block))
                    best[rows], score[rows] = np.array(model.value.languages, object)[p.argmax(axis=1)], p.max(axis=1)
                none = ~batch.column("lettered").to_numpy(zero_copy_only=False)
                best[none], score[none] = UNKNOWN, 0.0
            accepted = score >= (model.value.least if model.value else 1.0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(best, pa.string()), "score": score, "accepted": accepted,
            })

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lettered)
    return texts.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, accepted boolean")
