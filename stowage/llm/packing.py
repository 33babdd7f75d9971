"""Pack tokenised documents into fixed windows with a controlled mixture of sources.

Documents wait in one queue per source.  Every window owes each source its
share of the window; deficit round-robin serves the queues that are owed
tokens, and what a source got too little or too much is carried to the next
window.  Lanes of documents are packed in parallel.  A lane's opening deficits
follow from the token counts of all lanes before it, so they carry over from
lane to lane as if one packer had filled all windows in turn.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import saved, spread, text_bytes
from stowage.operators.scan import order_bucket, prefix_sum

LANE_MEGABYTES = 12
LEAST_PIECE = 256
CACHED_WORDS = 600_000

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, word by word.

    For tokenizers that drop white space, ignore case and split punctuation from
    letters, a text's ids are those of its words in order.  Words repeat a lot,
    so their ids are remembered; once there are too many, only those met since
    the last time are kept.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        # Special tokens are matched before the case is dropped.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = set().union(*words).difference(self.known)
        seen = [w for w in new if w in self.older]
        self.known.update((w, self.older[w]) for w in seen)
        new.difference_update(seen)
        ended = [w for w in new if w[-1] in b".," and w[-2:-1].isalpha()]
        self._learn(new.difference(ended).union(w[:-1] for w in ended).union((b".", b",")).difference(self.known))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<u4") for w in words]

    def _learn(self, words: set[bytes]) -> None:
        listed = list(words)
        for k in range(0, len(listed), 10_000):
            part = listed[k:k + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, found))


def encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` (two bytes each if they fit, else four) and ``n_tokens``, the end id included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                ids = [np.append(x, np.uint32(end_id)) for x in own.encode(list(text_bytes(part["text"])))]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["source"],
                    pa.array([_packed(x) for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64()),
                ], ["doc_id", "source", "ids", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, source string, ids binary, n_tokens long")


def _packed(ids: np.ndarray) -> bytes:
    """A width mark, then the ids."""
    small = ids.max() < 1 << 16
    return (b"\2" if small else b"\4") + ids.astype("<u2" if small else "<u4").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def fill_windows(queues: dict[str, deque], share: dict[str, float], owed: dict[str, float], size: int):
    """Yield ``(window, offset, window length, document, start, length)`` for every piece.

    ``queues`` holds ``(document, length)`` by source.  Windows have ``size``
    tokens; what is left at the end fills windows whose lengths are powers of
    two, so nothing is padded.  A served source gives at least ``LEAST_PIECE``
    tokens, a whole document, or what fits, so documents are not shredded.
    """
    left = sum(length for queue in queues.values() for _, length in queue)
    turn = deque(sorted(s for s, queue in queues.items() if queue))
    given = dict.fromkeys(turn, 0)
    window = 0
    while left:
        length = size if left >= size else 1 << (left.bit_length() - 1)
        waiting = sum(share[s] for s in turn)
        for s in turn:
            owed[s] += length * (share[s] / waiting if waiting > 0 else 1 / len(turn))
        offset = 0
        while offset < length:
            source = next((s for s in turn if owed[s] > 0), None) or max(turn, key=owed.__getitem__)
            document, whole = queues[source][0]
            start = given[source]
            piece = min(whole - start, length - offset, max(int(owed[source]), LEAST_PIECE))
            yield window, offset, length, document, start, piece
            offset += piece
            owed[source] -= piece
            given[source] += piece
            if given[source] == whole:
                queues[source].popleft()
                given[source] = 0
            while turn[0] != source:
                turn.rotate(-1)
            if queues[source]:
                turn.rotate(-1)
            else:
                turn.popleft()
        left -= length
        window += 1


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "`offset` long, sequence_length long, source string")


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
         mixture: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents in their places: one row per piece, see ``PIECES``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  A null or empty text is its end id alone.  A null source is a
    source of its own, and repeated rows are packed as often as they occur.
    ``mixture`` gives the wanted share of tokens by source (others: 0, served
    when nothing else waits); by default each source keeps its share of all
    tokens, so all queues run dry together.
    """
    lanes = spread(docs, "text", LANE_MEGABYTES)
    tokens = saved(tokenized(docs, tokenizer_file, end_id).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int")))
    deficits = _opening_deficits(tokens, mixture)

    def run(key, rows: pa.Table, owed: pa.Table) -> pa.Table:
        return _pack_lane(key[0].as_py(), rows, owed, window)

    return tokens.groupBy("lane").cogroup(deficits.groupBy("to_lane")).applyInArrow(run, PIECES)


def _opening_deficits(tokens: DataFrame, mixture: dict[str, float] | None) -> DataFrame:
    """What each source is owed when a lane begins: its share of all tokens in earlier lanes, less its own there."""
    source = F.coalesce("source", F.lit(""))
    counts = saved(tokens.groupBy("lane", source.alias("source")).agg(F.sum("n_tokens").alias("n")))
    by_source = counts.groupBy("source").agg(F.sum("n").alias("all_n"))
    total = by_source.agg(F.sum("all_n")).first()[0] or 1
    if mixture:
        whole = sum(mixture.values())
        wanted = F.create_map(*(F.lit(x) for s, v in mixture.items() for x in (s, v / whole)))
        shares = by_source.select("source", F.coalesce(F.try_element_at(wanted, "source"), F.lit(0.0)).alias("share"))
    else:
        shares = by_source.select("source", (F.col("all_n") / total).alias("share"))
    part = order_bucket(F.col("lane"), 1 << 12)
    lanes = prefix_sum(counts.groupBy("lane").agg(F.sum("n").alias("n")), "n", "n_before", ["lane"], part, inclusive=False)
    own = prefix_sum(counts, "n", "own_before", ["lane"], part, ["source"], inclusive=False)
    return (own.join(lanes.select("lane", "n_before"), "lane").join(shares, "source").select(
        F.col("lane").alias("to_lane"), "source", "share", (F.col("share") * F.col("n_before") - F.col("own_before")).alias("owed")))


def _pack_lane(lane: int, rows: pa.Table, owed: pa.Table, window: int) -> pa.Table:
    ids = [_unpacked(x.as_py()) for x in rows["ids"].combine_chunks()] if rows.num_rows else []
    doc_ids = rows["doc_id"].to_pylist()
    sources = [s or "" for s in rows["source"].to_pylist()]
    queues: dict[str, deque] = {}
    for k in sorted(range(len(ids)), key=lambda k: (doc_ids[k] is None, doc_ids[k] or 0)):
        queues.setdefault(sources[k], deque()).append((k, len(ids[k])))
    names = owed["source"].to_pylist()
    pieces = list(fill_windows(queues, dict(zip(names, owed["share"].to_pylist())),
                               dict(zip(names, owed["owed"].to_pylist())), window))
    out = [(doc_ids[k], start, n, zlib.crc32(ids[k][start:start + n]), len(ids[k]),
            (lane << 32) + w, offset, length, sources[k])
           for w, offset, length, k, start, n in pieces]
    types = [pa.int64()] * 8 + [pa.string()]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "source"]
    columns = zip(*out) if out else [[] for _ in names]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)
