"""Score texts with an n-gram language model learned from the same table.

The model is a weighted automaton.  Each run of up to ``order`` - 1 words seen
in training is a state; an arc leads from a state to the next word and carries
its smoothed probability there; a failure arc leads from each state to that of
the run without its first word, and at last to the root, which has an arc for
every word.  A text is read once from left to right: failure arcs are followed
until a state has an arc for the next word, and the log-probabilities add up.
With ``c`` for training counts and ``h'`` for a run ``h`` without its first
word, runs are smoothed by a Dirichlet prior:

    p(w | h) = (c(h w) + prior * p(w | h')) / (c(h) + prior)

so the failure arc of ``h`` weighs ``prior / (c(h) + prior)``.

The automaton grows with the corpus and is never held in one place.  Documents
are dealt into blocks.  Each block asks for the counts of its own words and
runs, and gets just the part of the automaton that its texts can reach.  Keys
are hashes, of 64 bits for words and 56 for runs.  They travel as sorted arrays cut by value range, compressed
as differences, and the answers hold only counts in the order of the keys asked.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import saved, spread, text_bytes, words_of

BLOCK_MEGABYTES = 12
RANGE_MEGABYTES = 16
END = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Runs far outnumber words, and their lowest byte would be a fifth of all that is sent.  Without it,
# among ten thousand million runs one in seven million still shares its key with another.
_RUN_BITS = np.uint64(0xFFFFFFFFFFFFFF00)


def _word_keys(texts: Iterable[bytes]) -> list[np.ndarray]:
    """Hashes of each text's words, then of its end."""
    known: dict[bytes, int] = {}
    out = []
    for text in texts:
        words = words_of(text)
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        keys = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        out.append(np.append(keys, END))
    return out


def _run_keys(words: np.ndarray, order: int) -> np.ndarray:
    """Hash of each word with the ``order`` - 1 before it; one end stands before the first word."""
    keys = words
    for _ in range(order - 1):
        before = np.concatenate(([END], keys[:-1]))
        mixed = (before ^ (before >> np.uint64(29))) * _MIX + words
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        keys = mixed ^ (mixed >> np.uint64(31))
    if order > 1:
        keys = keys & _RUN_BITS
    return keys[max(order - 2, 0):]


def _squeezed(values: np.ndarray) -> bytes:
    """Unsigned integers, compressed with the bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _opened(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _ranges(keys: np.ndarray, n: int) -> np.ndarray:
    """Where sorted keys cross into each of ``n`` equal value ranges."""
    bounds = np.array([(k << 64) // n for k in range(1, n)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


def _asked(rows: pa.Table, n_ranges: int, longest: int) -> pa.Table:
    """One block's distinct words and runs with their training counts, cut by range."""
    texts = _word_keys(text_bytes(rows["text"].combine_chunks()))
    trains = rows["trains"].to_pylist()
    out = []
    for order in range(1, longest + 1):
        runs = [_run_keys(x, order) for x in texts]
        every = np.concatenate(runs)
        weight = np.repeat(np.array(trains, np.int64), [len(x) for x in runs])
        keys, place = np.unique(every, return_inverse=True)
        counts = np.bincount(place, weight, len(keys))
        del runs, every, weight, place
        cuts = _ranges(keys, n_ranges)
        out += [(order, k, _squeezed(np.diff(keys[a:b], prepend=np.uint64(0))), _squeezed(counts[a:b]))
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    block = rows["block"][0].as_py()
    orders, ranges, keys, counts = zip(*out)
    return pa.table({"block": pa.array([block] * len(out), pa.int32()), "order": pa.array(orders, pa.int32()),
                     "range": pa.array(ranges, pa.int32()), "keys": pa.array(keys, pa.binary()),
                     "counts": pa.array(counts, pa.binary())})


def _answered(rows: pa.Table) -> pa.Table:
    """Corpus counts for every block that asked in one range, and the range's own totals."""
    keys = [np.cumsum(_opened(x.as_py())) for x in rows["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_opened(x.as_py()) for x in rows["counts"]])
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    cuts = np.cumsum([0, *map(len, keys)])
    answers = [_squeezed(totals[place[a:b]]) for a, b in zip(cuts, cuts[1:])]
    n = len(answers)
    return pa.table({
        "block": rows["block"], "order": rows["order"], "range": rows["range"], "totals": pa.array(answers, pa.binary()),
        "tokens": pa.array([int(totals.sum())] + [0] * (n - 1), pa.int64()),
        "distinct": pa.array([int((totals > 0).sum())] + [0] * (n - 1), pa.int64()),
    })


def traverse(roots: list[float], levels: list[tuple[list[float], list[float]]]) -> float:
    """Log-probability of one text, by token.

    ``levels`` holds, longest runs first, the arcs from the state there (NaN
    where it has none) and the weights of its failure arc.
    """
    steps = roots
    for arcs, failures in reversed(levels):
        steps = [arc if arc == arc else failure + lower for arc, failure, lower in zip(arcs, failures, steps)]
    return sum(steps)


def _scored(rows: pa.Table, answers: pa.Table, n: int, v: int, prior: float, longest: int) -> pa.Table:
    texts = _word_keys(text_bytes(rows["text"].combine_chunks()))
    lengths = np.array([len(x) for x in texts])
    words = np.concatenate(texts)
    answers = answers.sort_by([("order", "ascending"), ("range", "ascending")])
    parts = {order: [np.zeros(0, np.uint64)] for order in range(1, longest + 1)}
    for order, totals in zip(answers["order"].to_pylist(), answers["totals"]):
        parts[order].append(_opened(totals.as_py()))

    keys, word_at = np.unique(words, return_inverse=True)
    word_counts = np.concatenate(parts[1]).astype(np.float64)
    counts = word_counts[word_at]
    root = np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))
    ends = np.cumsum(lengths)
    place = np.arange(len(words)) - np.repeat(ends - lengths, lengths)
    known_words, chance, levels = counts > 0, 10 ** root, []
    for order in range(2, longest + 1):
        context = np.concatenate(([0], counts[:-1]))
        context[place == 0] = word_counts[np.searchsorted(keys, END)] if order == 2 else 0
        context[place < order - 2] = 0
        _, run_at = np.unique(np.concatenate([_run_keys(x, order) for x in texts]), return_inverse=True)
        counts = np.zeros(len(words))
        counts[place >= order - 2] = np.concatenate(parts[order]).astype(np.float64)[run_at]
        chance = (counts + prior * chance) / (context + prior)
        levels.insert(0, (np.where(counts > 0, np.log10(chance), np.nan), np.log10(prior / (context + prior))))

    known, base, score = [], [], []
    for a, b in zip(ends - lengths, ends):
        known.append(int(known_words[a:b].sum()))
        base.append(float(root[a:b].sum()))
        score.append(traverse(root[a:b].tolist(), [(x[a:b].tolist(), y[a:b].tolist()) for x, y in levels]))
    return pa.table({"doc_id": rows["doc_id"], "trains": rows["trains"], "n_tokens": pa.array(lengths, pa.int64()),
                     "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([n] * len(texts), pa.int64()),
                     "base_score": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64())})


SCORES = ("doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def score_texts(docs: DataFrame, trains: str = "trains", prior: float = 300.0, order: int = 2) -> DataFrame:
    """Score every row of ``docs`` with a model of those where column ``trains`` is true; see ``SCORES``.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``trains`` (null:
    false); other columns are ignored.  Each word's probability depends on the
    ``order`` - 1 words before it.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of its single words alone.  A
    null or empty text is an end alone.  With no training text, every word has
    the probability of an unknown one.  Repeated rows count and are scored as
    often as they occur.
    """
    blocks = spread(docs, "text", BLOCK_MEGABYTES)
    n_ranges = -(-blocks * BLOCK_MEGABYTES // RANGE_MEGABYTES)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col(trains), F.lit(False)).alias("trains"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int").alias("block"))
    asked = rows.groupBy("block").applyInArrow(
        lambda t: _asked(t, n_ranges, order), "block int, `order` int, `range` int, keys binary, counts binary")
    answers = saved(asked.groupBy("order", "range").applyInArrow(
        _answered, "block int, `order` int, `range` int, totals binary, tokens long, distinct long"), free_shuffles=True)
    n, v = answers.where("`order` = 1").agg(F.sum("tokens"), F.sum("distinct")).first()
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _scored(t, a, n or 0, v or 0, prior, order), SCORES)
