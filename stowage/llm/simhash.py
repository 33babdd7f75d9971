"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set where more than half of the document's word shingles
have it set in their hash.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form components.

Equal fingerprints are merged first, so exact copies cost one row.  The
different ones are compared exactly, in tiles, with exclusive-or and bit
counts.  Which tiles meet follows from two facts about a pair within the
radius: with the 64 bits cut into ``radius + 3`` parts, at least three parts
agree; and the numbers of set bits differ by at most the radius.  Rows are
therefore dealt out by three agreeing parts and by bit count, each row also to
the next ``radius`` bit counts, and no pair of tiles outside those is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import saved, text_bytes, words_of
from stowage.llm.components import components, local_roots

TILE = 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; a text without words has fingerprint 0."""
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(starts) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, bits long")


def part_masks(radius: int) -> list[int]:
    """Signed masks of every choice of three parts out of ``radius + 3``."""
    parts = radius + 3
    edges = [64 * k // parts for k in range(parts + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within the radius of each other.

    ``distinct`` has one row per fingerprint: ``bits`` and ``node``.  A tile run
    returns one star per set of connected nodes, not every pair.
    """
    masks = F.explode(F.array(*(F.struct(F.lit(k).alias("choice"), F.lit(m).alias("mask"))
                                for k, m in enumerate(part_masks(radius)))))
    count = F.bit_count("bits").cast("int")
    dealt = (
        distinct.select("node", "bits", masks.alias("m"))
        .select("node", "bits", F.col("m.choice").alias("choice"),
                F.col("bits").bitwiseAND(F.col("m.mask")).alias("part"),
                F.explode(F.sequence(count, count + radius)).alias("ones"))
        .repartition("choice", "part", "ones")
        .sortWithinPartitions("choice", "part", "ones")
    )
    return dealt.mapInArrow(lambda batches: _compare_runs(batches, radius), "a long, b long").distinct()


def _compare_runs(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each run of equal keys; the last run waits for the next batch."""
    rest = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                                for c in ("choice", "part", "ones", "node", "bits")])
        rows = np.concatenate([rest, rows])
        starts = np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]) if len(rows) else [0]
        rest = rows[starts[-1]:]
        yield _linked(rows[:starts[-1]], radius)
    yield _linked(rest, radius)


def _linked(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    run = np.cumsum(np.r_[0, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]) if len(rows) else np.empty(0, int)
    node, bits = rows[:, 3], np.ascontiguousarray(rows[:, 4]).view(np.uint64)
    ones = np.bitwise_count(bits).astype(np.int64)
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for i in range(0, len(rows), TILE):
        i_end = min(i + TILE, len(rows))
        for j in range(i, len(rows), TILE):
            if run[j] > run[i_end - 1]:
                break
            j_end = min(j + TILE, len(rows))
            if (ones[i:i_end].min() > ones[j:j_end].max() + radius
                    or ones[j:j_end].min() > ones[i:i_end].max() + radius):
                continue
            close = np.bitwise_count(bits[i:i_end, None] ^ bits[None, j:j_end]) <= radius
            x, y = np.nonzero(close & (run[i:i_end, None] == run[None, j:j_end]))
            forward = x + i < y + j
            left.append(x[forward] + i)
            right.append(y[forward] + j)
    root = local_roots(len(rows), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(len(rows)))
    return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])


def simhash_components(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    component id is the smallest document id reachable over links, the
    document's own included.  Null and blank texts share fingerprint zero and
    link like any other.  A repeated row is returned as often as it occurs; an
    empty table gives an empty result.  A null ``doc_id`` is never a component
    id unless its whole component has none.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = components(near_links(distinct.where("node is not null"), radius))
    named = distinct.join(found, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without the documents whose component has a smaller document id.

    All columns are kept.  Rows without a ``doc_id`` stay; repeated rows of one
    document stay or go together.
    """
    copies = simhash_components(docs, shingle_words, radius).where("doc_id > component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
