"""Sampled segmentations and packed sequences: exact round trips and the promised distributions."""

import os
import zlib
from collections import Counter
from math import exp

import numpy as np
from tokenizers import Tokenizer

from stowage.llm import packing, subword_sampling

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_segmentations_are_distinct_and_decode(spark):
    texts = [None, "", " ", "a", "  two  blanks\n\ttab ", "naïve Ünïcode 😀 執 \x00", "word " * 20_000, "x" * 3000, "the the"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, sample int")
    found = subword_sampling.sample_segmentations(docs, PIECES, samples=3, seed=1).collect()
    by_doc = {}
    for r in found:
        assert r.round_trip and r.log_prob <= 1e-9 and r.inclusion <= 1e-9
        by_doc.setdefault(r.doc_id, []).append(bytes(r.ids))
    assert all(len(set(v)) == len(v) for v in by_doc.values())
    assert len(by_doc) == len(texts) + 1 and by_doc[0] == by_doc[1] == [b""] and len(by_doc[6]) == 3
    again = subword_sampling.sample_segmentations(docs.repartition(3), PIECES, samples=3, seed=1).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert subword_sampling.sample_segmentations(docs.limit(0), PIECES).count() == 0


def test_samples_follow_the_lattice_without_replacement():
    own = subword_sampling.Lattices(PIECES)
    n = 20_000
    rows = subword_sampling._sampled(own, list(range(n)), ["on it"] * n, 2, 5).to_pylist()
    prob = {r["ids"]: exp(r["log_prob"]) for r in rows}
    assert abs(sum(prob.values()) - 1) < 0.01
    pairs = Counter((a["ids"], b["ids"]) for a, b in zip(rows[::2], rows[1::2]))
    for a, p in prob.items():
        for b, q in prob.items():
            want = 0 if a == b else p * q / (1 - p)
            assert abs(pairs[a, b] / n - want) < 5 * (want / n) ** 0.5 + 1e-3


def test_all_segmentations_are_found_before_the_search_ends():
    own = subword_sampling.Lattices(PIECES)
    for key in range(20):
        rows = subword_sampling._sampled(own, [key], ["on it"], 500, 3).to_pylist()
        assert len({r["ids"] for r in rows}) == len(rows) < 500
        assert abs(sum(exp(r["log_prob"]) for r in rows) - 1) < 1e-9


def test_noise_is_drawn_for_all_texts_of_a_batch_at_once(monkeypatch):
    own, calls, mixed = subword_sampling.Lattices(PIECES), [], subword_sampling._mixed
    monkeypatch.setattr(subword_sampling, "_mixed", lambda *parts: calls.append(parts) or mixed(*parts))
    subword_sampling._sampled(own, [1, 2], ["on it"] * 2, 3, 5)
    few = len(calls)
    subword_sampling._sampled(own, list(range(40)), ["on it"] * 40, 3, 5)
    assert len(calls) == 2 * few


def test_packing_places_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "spread", lambda *_: 3)
    rng = np.random.default_rng(0)
    texts = [None, "", "It's A.B., 3.14 İ <|endoftext|>. é"] + [
        " ".join(f"w{k}" for k in rng.integers(0, 999, n)) for n in rng.integers(1, 1500, 150)]
    rows = [(i, t, None if i % 9 == 0 else "abc"[i % 3], "clash") for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string, lane string"), WORDS).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == set(range(len(texts)))
    for doc_id, own in by_doc.items():
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == own[0].sequence_length <= 2048 and at & (at - 1) == 0


def test_windows_keep_to_the_mixture():
    queues = {s: packing.deque((f"{s}{k}", 700) for k in range(n)) for s, n in (("a", 300), ("b", 100))}
    owed = {"a": 0.0, "b": 0.0}
    given = Counter()
    for window, _, _, document, _, length in packing.fill_windows(queues, {"a": 0.75, "b": 0.25}, owed, 2048):
        given[document[0]] += length
        total = sum(given.values())
        assert abs(given["a"] - 0.75 * total) < 2 * 2048
    assert given == {"a": 210_000, "b": 70_000}
