"""Quality of a text by a small convolutional network over its bytes.

The text is covered by chunks of 16 bytes that overlap by half. Each byte comes
as its class (small letter, capital, digit, and so on), each chunk also with how
far it repeats the bytes shortly before it. Learned filters score every chunk;
each filter's highest score in the text goes into one probability. Scoring
a text reads all of it, and costs a few matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hashing import Block, counts_to_bounds, text_blocks
from tillstar.llm.learning import labelled_sample

STEP = 8
FILTERS = 12
#: Distances at which repeated bytes are looked for: most words fit in.
LAGS = range(1, 25)
EPOCHS = 12
BATCH = 64
RATE = 0.02

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"?-()", "!")
#: One column for each class, then one for other printable characters and one for bytes beyond ASCII.
BYTES = np.zeros((256, len(_CLASSES) + 2), np.float32)
BYTES[33:127, -2] = 1
BYTES[128:, -1] = 1
for _i, _members in enumerate(_CLASSES):
    BYTES[[ord(c) for c in _members]] = np.eye(BYTES.shape[1], dtype=np.float32)[_i]
_WIDTH = 2 * STEP * BYTES.shape[1] + 1


def chunks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A row of inputs for each chunk, and each document's bounds among them; an empty text has one chunk."""
    sizes = np.diff(block.bounds)
    bounds = counts_to_bounds(np.maximum(-(-sizes // STEP), 1) + 1)
    padded = np.zeros(bounds[-1] * STEP, np.uint8)
    for at, start, size in zip((bounds * STEP).tolist(), block.bounds.tolist(), sizes.tolist()):
        padded[at : at + size] = block.data[start : start + size]
    half = BYTES[padded].reshape(len(padded) // STEP, -1)
    most = np.zeros(len(half), np.uint8)
    same = np.zeros(len(padded), bool)
    for lag in LAGS:
        np.equal(padded[lag:], padded[:-lag], out=same[lag:])
        np.logical_and(same, padded, out=same)
        count = np.bitwise_count(same.view(np.uint64))
        np.maximum(most[:-3], count[:-3] + count[1:-2] + count[2:-1] + count[3:], out=most[:-3]) if len(count) > 3 else None
        same[: lag + 1] = False
    # The last row of a document is padding; its chunk would reach into the next one.
    rows = np.ones(len(half), bool)
    rows[bounds[1:] - 1] = False
    at = np.flatnonzero(rows)
    repeated = (most[at] >= 4 * STEP - 2).astype(np.float32)
    return np.concatenate([half[at], half[at + 1], repeated[:, None]], axis=1), bounds - np.arange(len(bounds))


class Network(NamedTuple):
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each filter's highest score in each document."""
        return np.maximum(np.maximum.reduceat(inputs @ self.filters + self.filter_bias, bounds[:-1], axis=0), 0)

    def scores(self, block: Block) -> np.ndarray:
        return _sigmoid(self.pooled(*chunks(block)) @ self.output + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(sample: list[tuple[str, int]], seed: int = 1) -> Network:
    """Fit the network to texts and labels of 0 or 1 with Adam; the gradient runs through each filter's best chunk."""
    chance = np.random.default_rng(seed)
    weights = [
        chance.normal(0, 0.2, (_WIDTH, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        chance.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32),
    ]
    blocks = text_blocks(pa.array([t for t, _ in sample], pa.large_string()), 1)
    # All inputs are 0 or 1, so the whole sample is held in a byte each.
    documents = [(chunks(block)[0].astype(np.uint8), label) for block, (_, label) in zip(blocks, sample)]
    means, squares, steps = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = chance.permutation(len(documents))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            net, gradients = Network(*weights), [np.zeros_like(w) for w in weights]
            for inputs, label in ((documents[i][0].astype(np.float32), documents[i][1]) for i in batch):
                active = inputs @ net.filters + net.filter_bias
                best = active.argmax(axis=0)
                top = np.maximum(active[best, np.arange(FILTERS)], 0)
                error = _sigmoid(top @ net.output + net.bias) - label
                back = error * net.output * (top > 0)
                for total, gradient in zip(gradients, (inputs[best].T * back, back, error * top, error)):
                    total += gradient / len(batch)
            steps += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-8)
    return Network(*weights)


def score(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``: the probability that its label is 1.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1, for some rows. A null text
    counts as empty. Without labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    net = docs.sparkSession.sparkContext.broadcast(train(sample) if sample else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            for block in text_blocks(batch.column("text")) if net.value else ():
                scores[block.first : block.first + len(block)] = net.value.scores(block)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
