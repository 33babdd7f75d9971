"""A learned quality score for documents.

Words get vectors by random indexing: every word has a fixed sparse random
index vector, and a word's vector is the sum of the index vectors of its
neighbours over the whole corpus.  Words are hashed into a fixed number of
rows, so the table has one size for every corpus and its sums are ordinary
Spark aggregates.  A document is the mean and spread of its words' vectors, and
a two-layer network turns that into a probability, calibrated by a temperature
on documents it was not fitted to.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import labelled_sample, text_bytes

ROWS = 1 << 13
WIDTH = 32
REACH = 2
CACHED_WORDS = 300_000
CHUNK = 1 << 19
_TOKEN = re.compile(rb"[a-zA-Z\x80-\xff]+|[0-9]+|[^\x00-\x20a-zA-Z0-9\x80-\xff]")

# Each row's index vector: +1 in its first place, -1 in its second.
_PLUS = np.random.default_rng(1).integers(0, WIDTH, ROWS)
_MINUS = (_PLUS + np.random.default_rng(2).integers(1, WIDTH, ROWS)) % WIDTH


class _Words(dict):
    """The table row of every word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        row = self[word] = zlib.crc32(word) % ROWS
        return row


def _rows_of(text: bytes, known: _Words) -> np.ndarray:
    tokens = _TOKEN.findall(text)
    return np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))


def _add_neighbours(sums: np.ndarray, rows: np.ndarray) -> None:
    for apart in range(1, REACH + 1):
        for own, other in ((rows[:-apart], rows[apart:]), (rows[apart:], rows[:-apart])):
            sums += np.bincount(own * WIDTH + _PLUS[other], minlength=sums.size)
            sums -= np.bincount(own * WIDTH + _MINUS[other], minlength=sums.size)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all words in ``docs``, one per table row, centred and of length 1."""
    names = [f"s{k}" for k in range(WIDTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums, waiting, n = _Words(), np.zeros(ROWS * WIDTH, np.int64), [], 0
        for batch in batches:
            for text in text_bytes(batch["text"]):
                waiting.append(_rows_of(text, known))
                n += len(waiting[-1])
                if n >= CHUNK:
                    _add_neighbours(sums, np.concatenate(waiting))
                    waiting, n = [], 0
        if waiting:
            _add_neighbours(sums, np.concatenate(waiting))
        table = sums.reshape(ROWS, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), *(pa.array(table[used, k]) for k in range(WIDTH))], ["row", *names])

    partial = docs.select(F.col("text").cast("string")).mapInArrow(
        run, ", ".join(["`row` int", *(f"{n} long" for n in names)]))
    found = partial.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    if found.num_rows:
        sums = np.column_stack([found[n].to_numpy() for n in names]).astype(np.float64)
        size = np.abs(sums).sum(axis=1, keepdims=True)
        sums = sums / np.maximum(size, 1) - sums.sum(axis=0) / max(size.sum(), 1)
        vectors[found["row"].to_numpy()] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(text: bytes, vectors: np.ndarray, known: _Words) -> np.ndarray:
    """Mean and spread of a text's word vectors; zeros for a text without words."""
    rows = _rows_of(text, known)
    if not len(rows):
        return np.zeros(2 * WIDTH, np.float32)
    weight = np.bincount(rows, minlength=ROWS)
    used = np.flatnonzero(weight)
    own, weight = vectors[used], (weight[used] / len(rows)).astype(np.float32)
    mean = weight @ own
    return np.concatenate([mean, np.sqrt(np.maximum(weight @ (own * own) - mean * mean, 0))])


@dataclass
class TwoLayerNet:
    """Standardised inputs, one hidden layer, one probability with a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh((x - self.centre) / self.scale @ self.hidden + self.hidden_bias)
        return (h @ self.out + self.out_bias) / self.temperature

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -60, 60)))


def fit_net(x: np.ndarray, y: np.ndarray, units: int = 16, epochs: int = 60, seed: int = 7) -> TwoLayerNet:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature.

    With fewer than two rows of either class, the scores are the smoothed share
    of ones for every input.
    """
    width = x.shape[1]
    rng = np.random.default_rng(seed)
    share = (y.sum() + 1) / (len(y) + 2)
    if min(y.sum(), len(y) - y.sum()) < 2:
        return TwoLayerNet(np.zeros(width), np.ones(width), np.zeros((width, units)), np.zeros(units),
                           np.zeros(units), float(np.log(share / (1 - share))))
    order = rng.permutation(len(y))
    aside, fitted = order[:len(y) // 5], order[len(y) // 5:]
    net = TwoLayerNet(x.mean(axis=0), x.std(axis=0) + 1e-3, rng.normal(0, width ** -0.5, (width, units)),
                      np.zeros(units), rng.normal(0, units ** -0.5, units), float(np.log(share / (1 - share))))
    z = (x - net.centre) / net.scale
    weights = [net.hidden, net.hidden_bias, net.out, np.array([net.out_bias])]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(fitted)
        for k in range(0, len(fitted), 128):
            part = fitted[k:k + 128]
            h = np.tanh(z[part] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(h @ weights[2] + weights[3]))) - y[part]) / len(part)
            back = np.outer(error, weights[2]) * (1 - h * h)
            slopes = [z[part].T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ error, np.array([error.sum()])]
            step += 1
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.hidden, net.hidden_bias, net.out, net.out_bias = *weights[:3], float(weights[3][0])
    if len(aside):
        raw = net.logits(x[aside])
        loss = lambda t: np.logaddexp(0, np.where(y[aside] > 0, -raw, raw) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    net: TwoLayerNet

    def scores(self, column: pa.Array, known: _Words) -> np.ndarray:
        x = [pooled(t, self.vectors, known) for t in text_bytes(column)]
        return self.net.scores(np.array(x)) if x else np.empty(0)


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> QualityModel:
    """Fit to ``labels`` (``doc_id``, ``label`` 0 or 1; null labels are ignored).

    Word vectors come from all of ``docs``.  The network is fitted to at most
    ``most_labelled`` labelled documents, chosen by a hash of their ids.
    """
    vectors = word_vectors(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            x = [pooled(t, vectors, known).tolist() for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.list_(pa.float32())), batch["label"]], ["x", "label"])

    found = labelled_sample(docs, labels, most_labelled).select("text", "label").mapInArrow(
        run, "x array<float>, label double").toArrow()
    x = np.array(found["x"].to_pylist(), np.float64).reshape(-1, 2 * WIDTH)
    order = np.lexsort(x.T)  # the fit must not depend on the order in which rows arrive
    return QualityModel(vectors, fit_net(x[order], found["label"].to_numpy()[order]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(shared.value.scores(batch["text"], known))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def keep_quality(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(place), known) >= least))

    return docs.mapInArrow(run, docs.schema)
