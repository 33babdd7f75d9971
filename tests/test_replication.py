"""Every law of the plan for second copies, with too little room and with one big disk."""

import random

from inventory_builder import inventory
from stowage.operators.replication import plan_second_copies


def _check(photos, disks, links, plan):
    sizes, room, on = dict(photos), dict(disks), {p: set() for p, _ in photos}
    for photo, disk in links:
        on[photo].add(disk)
    lacking = {(p, n) for p, held in on.items() for n in (1, 2) if n > len(held)}
    assert sorted((r.photo_id, r.copy_no) for r in plan) == sorted(lacking)
    for r in sorted(plan, key=lambda r: (r.photo_id, r.copy_no)):
        if r.disk_id is not None:
            assert r.disk_id in room and r.disk_id not in on[r.photo_id]
            on[r.photo_id].add(r.disk_id)
            room[r.disk_id] -= sizes[r.photo_id]
    assert min(room.values(), default=0) >= 0
    without = {(r.photo_id, r.copy_no) for r in plan if r.disk_id is None}
    for photo, copy_no in without:
        assert all(left < sizes[photo] for disk, left in room.items() if disk not in on[photo])
        assert copy_no == 2 or (photo, 2) in without
    return len(without)


def _plan(spark, photos, disks, links):
    inv = inventory(spark, photo=[(p, "scan", s) for p, s in photos], disk=[(d, "Norvale", 1, f, 1) for d, f in disks],
                    pod=links)
    return _check(photos, disks, links, plan_second_copies(inv).collect())


def test_too_little_room(spark):
    rng = random.Random(7)
    photos = [(p, rng.choice([0, 1, 5, 5, 20, 90])) for p in range(1, 400)]
    disks = [(d, rng.choice([0, 0, 3, 30, 100])) for d in range(1, 25)] + [(50, 1500)]
    links = [(p, d) for p, _ in photos for d in rng.sample(range(1, 25), rng.choice([0, 1, 1, 2, 3]))]
    links += [(p, 50) for p, _ in photos[:100] if not any(q == p for q, _ in links)]
    assert _plan(spark, photos, disks, links) > 50


def test_plenty_of_room(spark):
    photos = [(p, 3) for p in range(1, 200)]
    assert _plan(spark, photos, [(d, 10_000) for d in range(1, 4)], [(p, 1) for p in range(1, 100)]) == 0


def test_one_disk_and_none(spark):
    assert _plan(spark, [(1, 2), (2, 0)], [(9, 5)], [(2, 9)]) == 2
    assert _plan(spark, [(1, 0)], [], []) == 2
    assert _plan(spark, [], [(9, 5)], []) == 0
