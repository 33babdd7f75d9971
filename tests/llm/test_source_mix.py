"""Source mixing against a queue-by-queue model, and the budget shared among sources."""

import pytest
import xxhash

from stowage.llm.source_mix import mix_sources

DOCS = "doc_id long, source string, text string, size string, `at` int"  # the last two names clash


def plain_targets(sizes, weights, budget, most_copies):
    """Share the budget by weight; whatever exceeds a source's limit goes to the others again."""
    full, open_ = {}, dict(weights)
    while open_:
        left, total = budget - sum(full.values()), sum(open_.values())
        over = {s: most_copies * sizes[s] for s, w in open_.items() if left * w / total > most_copies * sizes[s]}
        if not over:
            return full | {s: left * w / total for s, w in open_.items()}
        full |= over
        open_ = {s: w for s, w in open_.items() if s not in over}
    return full


def _mixed(spark, rows, **kw):
    df = spark.createDataFrame([(i, s, t, "x", 1) for i, s, t in rows], DOCS)
    return mix_sources(df, (5, 2, 1), **kw).collect()


def test_sources_reach_their_targets(spark):
    rows = [(i, "ab"[i % 2], "w " * (i % 7 * 30)) for i in range(200)]
    rows += [(1000, None, "long " * 5000), (1001, "", "one two"), (1002, "", None), (1003, "b", " \t\n")]
    rows += [(7, "a", "repeated row")] * 3
    got = _mixed(spark, rows, piece_words=50)
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    order = ["", "a", "b", None]
    want = plain_targets(sizes, dict(zip(order, (5, 2, 1, 5))), sum(sizes.values()), 3)
    assert want[""] == 6  # a small source stops at three times its size
    for source in order:
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert mine[0].target == pytest.approx(want[source], rel=1e-12)
        assert abs(sum(r.taken for r in mine) - want[source]) <= 50
    assert sum(r.taken for r in got) == sum(sizes.values())
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    assert all((r.finish is None) == (r["size"] == 0) for r in got if r.taken or not r["size"])
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, _mixed(spark, rows, piece_words=50)), key=str)


def test_documents_are_served_by_virtual_finish_time(spark):
    rows = [(i, "ab"[i % 2], "w " * (10 + i)) for i in range(20)]
    got = {r.doc_id: r for r in _mixed(spark, rows, share=0.5, piece_words=1000)}
    queued, finish = {"a": 0, "b": 0}, []
    weight = {"a": 5, "b": 2}
    budget = sum(10 + i for i in range(20)) // 2
    def shuffled(i):  # the seed, then each column, is hashed on top of the one before
        h = 42
        for value, width in ((i, 8), (10 + i, 8), (0, 4)):
            h = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), h)
        return h - (1 << 64) if h >> 63 else h
    for i in sorted(range(20), key=shuffled):
        source = "ab"[i % 2]
        begins = queued[source] / weight[source]
        queued[source] += 10 + i
        if begins < budget / 7:
            finish.append((queued[source] / weight[source], i))
    left = budget
    for _, i in sorted(finish):
        assert got[i].taken == min(left, 10 + i), i
        left -= got[i].taken
    assert left == 0


def test_no_documents_and_no_words(spark):
    assert _mixed(spark, []) == []
    assert [r.taken for r in _mixed(spark, [(1, "a", ""), (2, None, None)])] == [0, 0]
