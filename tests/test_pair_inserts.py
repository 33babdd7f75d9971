"""Joint inserts of a disk and a photo against a call-by-call model, and long chains of clashes."""

import random

from stowage.operators import pair_inserts
from stowage.operators.pair_inserts import settle_pair_inserts

EVENTS = "key long, seq long, op string"


def _settled(spark, photo, disk):
    frames = [spark.createDataFrame(rows, EVENTS) for rows in (photo, disk)]
    return {r.seq: r.pair_ok for r in settle_pair_inserts(*frames, bucket_width=64).collect()}


def test_random_calls(spark):
    rng = random.Random(5)
    events = {"photo": [], "disk": []}
    taken, want = {"photo": set(), "disk": set()}, {}
    for seq in range(1500):
        op = rng.choice(["pair"] * 6 + ["add", "del"])
        keys = {"photo": rng.randrange(25), "disk": rng.randrange(25)}
        sides = ("photo", "disk") if op == "pair" else (rng.choice(["photo", "disk"]),)
        for side in sides:
            events[side].append((keys[side], seq, op))
        if op == "pair":
            want[seq] = not any(keys[s] in taken[s] for s in sides)
        for side in sides:
            if op == "del":
                taken[side].discard(keys[side])
            elif op == "add" or want[seq]:
                taken[side].add(keys[side])
    assert _settled(spark, events["photo"], events["disk"]) == want


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    store = pair_inserts.materialize
    monkeypatch.setattr(pair_inserts, "materialize", lambda df, label: rounds.append(label) or store(df, label))
    # Call n clashes with the one before it on a disk if n is odd, else on a photo.
    calls = range(1000)
    got = _settled(spark, [((n + 1) // 2, n, "pair") for n in calls], [(n // 2, n, "pair") for n in calls])
    assert got == {n: n % 2 == 0 for n in calls}
    assert len(rounds) <= 12


def test_no_calls(spark):
    assert _settled(spark, [], []) == {}
