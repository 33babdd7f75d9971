"""A learned toxicity score for documents.

A bidirectional gated recurrent network reads overlapping windows of words.
Each word enters as the sum of a word vector and its character n-gram vectors,
so inflected and glued forms of a known insult are caught as well.  Attention
pools the states of a window into one logit.  Training sees whole texts, so only
document labels are needed; it pools their windows softly (``log sum exp`` of the
logits), so that every window learns.  A finished score is that of the most toxic
window, which doesn't grow with the length of a clean text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import labelled_sample, text_bytes, words_of

WINDOW, STRIDE = 32, 24
WIDTH, UNITS = 12, 8
WORD_ROWS, CHAR_ROWS = 1 << 14, 1 << 16
NGRAMS = (3, 5, 7)
BATCH_WORDS = 60_000
#: Long texts are scored in pieces of this many window starts.
PIECE_WINDOWS = 2_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Windows:
    """Texts as windows over a list of distinct words, with each word's table rows."""

    def __init__(self, texts: list[list[bytes]]):
        place: dict[bytes, int] = {}
        own = [np.fromiter((place.setdefault(w, len(place)) for w in t), np.int64, len(t)) for t in texts]
        words = list(place)
        self.word_rows = np.array([zlib.crc32(w.strip(b".,;:!?\"'()")) % WORD_ROWS for w in words], np.int64)
        self._find_ngrams(words)
        counts = [1 + max(0, -(-(len(t) - WINDOW) // STRIDE)) for t in own]
        self.first = np.cumsum([0, *counts[:-1]])
        self.texts = np.repeat(np.arange(len(texts)), counts)
        self.index = np.zeros((sum(counts), WINDOW), np.int64)
        self.mask = np.zeros((sum(counts), WINDOW), bool)
        for first, n, t in zip(self.first, counts, own):
            padded = np.zeros((n - 1) * STRIDE + WINDOW, np.int64)
            padded[:len(t)] = t
            at = np.arange(n)[:, None] * STRIDE + np.arange(WINDOW)
            self.index[first:first + n] = padded[at]
            self.mask[first:first + n] = at < len(t)

    def _find_ngrams(self, words: list[bytes]) -> None:
        data = np.frombuffer(b"".join(b"\1%b\2" % w for w in words), np.uint8).astype(np.uint64)
        owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
        rows, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n in NGRAMS:
            if len(data) < n:
                continue
            mixed = np.full(len(data) - n + 1, n, np.uint64)
            for k in range(n):
                mixed = mixed * np.uint64(0x100000001B3) + data[k:len(data) - n + 1 + k]
            inside = owner[:len(mixed)] == owner[n - 1:]
            mixed = (mixed[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
            rows.append((mixed % np.uint64(CHAR_ROWS)).astype(np.int64))
            owners.append(owner[:len(inside)][inside])
        owners_all = np.concatenate(owners)
        order = np.argsort(owners_all, kind="stable")
        self.char_rows, self.char_owner = np.concatenate(rows)[order], owners_all[order]
        self.char_weight = 1 / np.sqrt(np.maximum(np.bincount(self.char_owner, minlength=len(words)), 1)).astype(np.float32)


def _summed(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Row sums of ``values`` by sorted ``group``."""
    out = np.zeros((n, values.shape[1]), np.float32)
    if len(group):
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        out[group[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


class ToxicityNet:
    """The network's weights, its forward pass, and its slopes for training."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "words": draw(0.1, WORD_ROWS, WIDTH), "chars": draw(0.1, CHAR_ROWS, WIDTH),
            "input": draw(WIDTH ** -0.5, 2, WIDTH, 3 * UNITS), "bias": np.zeros((2, 3 * UNITS), np.float32),
            "state": draw(UNITS ** -0.5, 2, UNITS, 3 * UNITS),
            "attention": draw(0.1, 2 * UNITS), "out": draw(0.5, 2 * UNITS), "out_bias": np.full(1, -4, np.float32),
        }

    def forward(self, batch: Windows, keep: bool = False):
        """Window logits, and with ``keep`` what the slopes need."""
        w = self.weights
        x = w["words"][batch.word_rows] + batch.char_weight[:, None] * _summed(
            w["chars"][batch.char_rows], batch.char_owner, len(batch.word_rows))
        n = len(batch.index)
        states = np.zeros((2, WINDOW, n, UNITS), np.float32)
        steps: list[list] = [[], []]
        for d in (0, 1):
            gates = x @ w["input"][d] + w["bias"][d] if len(x) else np.zeros((1, 3 * UNITS), np.float32)
            h = np.zeros((n, UNITS), np.float32)
            for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
                a, s = gates[batch.index[:, t]], h @ w["state"][d]
                zr = _sigmoid(a[:, :2 * UNITS] + s[:, :2 * UNITS])
                z, r = zr[:, :UNITS], zr[:, UNITS:]
                new = np.tanh(a[:, 2 * UNITS:] + r * s[:, 2 * UNITS:])
                if keep:
                    steps[d].append((t, z, r, new, h, s[:, 2 * UNITS:]))
                h = np.where(batch.mask[:, t, None], new + z * (h - new), h)
                states[d, t] = h
        both = np.concatenate([states[0], states[1]], axis=2)
        pull = np.where(batch.mask.T, both @ w["attention"], -30)
        pull = np.exp(pull - pull.max(axis=0))
        pull /= pull.sum(axis=0)
        pooled = np.einsum("tn,tnu->nu", pull, both)
        logits = pooled @ w["out"] + w["out_bias"]
        return (logits, (x, steps, both, pull, pooled)) if keep else logits

    def text_logits(self, batch: Windows, logits: np.ndarray) -> np.ndarray:
        return np.logaddexp.reduceat(logits, batch.first)

    def slopes(self, batch: Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        logits, (x, steps, both, pull, pooled) = self.forward(batch, keep=True)
        whole = self.text_logits(batch, logits)
        error = (_sigmoid(whole) - labels)[batch.texts] * np.exp(logits - whole[batch.texts]) / len(labels)
        error = error.astype(np.float32)
        out = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_pull = pull * (both @ w["out"] * error - (pooled @ w["out"] * error))
        out["attention"] = np.einsum("tn,tnu->u", d_pull, both)
        d_both = pull[:, :, None] * d_pooled + d_pull[:, :, None] * w["attention"]
        d_x = np.zeros_like(x)
        out["input"], out["state"], out["bias"] = (np.zeros_like(w[k]) for k in ("input", "state", "bias"))
        for d in (0, 1):
            d_h = np.zeros((len(batch.index), UNITS), np.float32)
            d_gates = np.zeros((WINDOW, len(batch.index), 3 * UNITS), np.float32)
            for t, z, r, new, h, s in reversed(steps[d]):
                d_h = d_h + d_both[t, :, d * UNITS:(d + 1) * UNITS]
                live = d_h * batch.mask[:, t, None]
                d_new = live * (1 - z) * (1 - new * new)
                d_z = live * (h - new) * z * (1 - z)
                d_r = d_new * s * r * (1 - r)
                d_gates[t] = np.concatenate([d_z, d_r, d_new], axis=1)
                d_state = np.concatenate([d_z, d_r, d_new * r], axis=1)
                out["state"][d] += h.T @ d_state
                d_h = np.where(batch.mask[:, t, None], d_h * z, d_h) + d_state @ w["state"][d].T
            flat = batch.index.T.ravel()
            order = np.argsort(flat, kind="stable")
            by_word = _summed(d_gates.reshape(-1, 3 * UNITS)[order], flat[order], len(x))
            out["input"][d] = x.T @ by_word
            out["bias"][d] = by_word.sum(axis=0)
            d_x += by_word @ w["input"][d].T
        out["words"], out["chars"] = np.zeros_like(w["words"]), np.zeros_like(w["chars"])
        np.add.at(out["words"], batch.word_rows, d_x)
        order = np.argsort(batch.char_rows, kind="stable")
        owner = batch.char_owner[order]
        out["chars"] += _summed((d_x * batch.char_weight[:, None])[owner], batch.char_rows[order], CHAR_ROWS)
        return out

    def fit(self, texts: list[list[bytes]], labels: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 5) -> None:
        """Adam over shuffled batches of whole texts."""
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), 32):
                part = order[k:k + 32]
                step += 1
                pace = rate * (1 - epoch / epochs) * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                for name, g in self.slopes(Windows([texts[i] for i in part]), labels[part]).items():
                    m, v = moments[name]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.weights[name] -= pace * m / (np.sqrt(v) + 1e-6)

    def scores(self, texts: Iterator[bytes]) -> np.ndarray:
        """Toxicity of whole texts, in batches of about ``BATCH_WORDS`` words.

        A long text is cut into pieces that hold the same windows, so the memory of a
        batch is bounded.
        """
        best: list[float] = []
        waiting: list[list[bytes]] = []
        owners: list[int] = []

        def score_waiting() -> None:
            if waiting:
                batch = Windows(waiting)
                logits = np.maximum.reduceat(self.forward(batch).astype(np.float64), batch.first)
                for owner, logit in zip(owners, logits):
                    best[owner] = max(best[owner], logit)
                waiting.clear()
                owners.clear()

        n, step = 0, PIECE_WINDOWS * STRIDE
        for text in texts:
            words = words_of(text)
            best.append(-np.inf)
            for start in range(0, max(1, len(words) - WINDOW + STRIDE), step):
                waiting.append(words[start:start + step - STRIDE + WINDOW])
                owners.append(len(best) - 1)
                n += len(waiting[-1])
                if n >= BATCH_WORDS:
                    score_waiting()
                    n = 0
        score_waiting()
        return _sigmoid(np.array(best, np.float64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 6_000, epochs: int = 6) -> ToxicityNet:
    """Fit to ``labels`` (``doc_id``, ``label`` 0 or 1; null labels are ignored).

    At most ``most_labelled`` labelled documents are used, chosen by a hash of
    their ids; small sets are gone through more often.  Without labels the
    network keeps its first weights and calls nothing toxic.
    """
    found = labelled_sample(docs, labels, most_labelled).select("doc_id", "text", "label").toArrow()
    found = found.sort_by("doc_id")
    net = ToxicityNet()
    if found.num_rows:
        texts = [words_of(t) for t in text_bytes(found["text"].combine_chunks())]
        net.fit(texts, found["label"].to_numpy(), max(epochs, min(30, 12_000 // found.num_rows)))
    return net


def score_toxicity(docs: DataFrame, net: ToxicityNet) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
