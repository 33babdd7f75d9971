"""Placements refused for want of room, against a call-by-call model of one disk."""

import random

from stowage.operators import capacity

EVENTS = ("disk_id long, d_epoch long, seq long, photo_id long, size long, event string, since long, f0 long")


def _refused(free, held, events):
    """Placements that a disk refuses when it takes one event after another, and those of photos it has."""
    placed, refused, needless = set(held), set(), set()
    for seq, event, photo, size in events:
        if event == "place" and photo in placed:
            needless.add(seq)
        elif event == "place":
            if size > free:
                refused.add(seq)
            else:
                placed.add(photo)
                free -= size
        elif photo in placed:
            placed.discard(photo)
            free += size
    return refused, needless


def _rows(disk, free, held, events, sizes):
    """Events as the replay hands them over; a deleted photo's earlier copies don't count any more."""
    rows, since = [(disk, -2, -1, p, sizes[p], "held", -2, free) for p in held], {}
    for seq, event, photo, size in events:
        rows.append((disk, -2, seq, photo, size, event, since.get(photo, -2), free))
        if event == "refund":
            since[photo] = seq
    return rows


def _judge(spark, monkeypatch, rows, open_calls):
    """The refused calls, and how many each round applied one by one."""
    applied, store = [], capacity._with_fits

    def counted(events, found):
        applied.append(found.count())
        return store(events, found)

    monkeypatch.setattr(capacity, "_with_fits", counted)
    got = capacity.refused_placements(spark.createDataFrame(rows, EVENTS), bucket_width=256, open_calls=open_calls)
    return {r.seq for r in got.collect()}, applied[1::2]


def test_disks_that_stay_nearly_full(spark, monkeypatch):
    rng = random.Random(6)
    rows, want, any_, seq = [], set(), set(), 0
    for disk in range(4):
        sizes = [rng.choice([0, 1, 3, 10, 40]) for _ in range(30)]
        held, events = rng.sample(range(30), 5), []
        for _ in range(150):
            photo, seq = rng.randrange(30), seq + 1
            events.append((seq, rng.choice(["place"] * 5 + ["remove", "refund"]), photo, sizes[photo]))
        rows += _rows(disk, 60, held, events, sizes)
        refused, needless = _refused(60, held, events)
        want, any_ = want | refused, any_ | needless
    got, applied = _judge(spark, monkeypatch, rows, open_calls=40)
    assert got - any_ == want and want
    assert max(applied) <= 4 * 40


def test_only_a_short_shortage_is_applied_call_by_call(spark, monkeypatch):
    sizes = [1] * 4000 + [500] * 20
    steps = [("place", p) for p in range(3000)] + [("place", p) for p in range(4000, 4020)]  # room for two of the last 20
    steps += [("remove", p) for p in range(4000, 4020)] + [("remove", p) for p in range(2500)]
    steps += [("place", p) for p in range(3000, 4000)] + [("place", p) for p in range(1000)]
    events = [(seq, event, photo, sizes[photo]) for seq, (event, photo) in enumerate(steps)]
    got, applied = _judge(spark, monkeypatch, _rows(7, 4100, [], events, sizes), open_calls=1000)
    assert got == _refused(4100, [], events)[0] == set(range(3002, 3020))
    assert len(applied) <= 2 and sum(applied) < 0.5 * len(events)
