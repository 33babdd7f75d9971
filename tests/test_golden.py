"""Golden results on a small hand-made inventory with empty disks, an unplaced photo,
zero sizes and ties; and the interface's own insert cases."""

import pytest

from inventory_builder import call, inventory, log, rows
from stowage.operators import  integrity
from stowage.operators.replay import replay

PHOTO = [(1, "Tree", 10), (2, "Tree", 20), (3, "Sea", 0), (4, "Sea", 40), (5, "Sky", 15), (6, "Fog", 100),
         (7, "Tree", 5)]
DISK = [(1, "DELL", 10, 20, 2), (2, "DELL", 30, 20, 3), (3, "HP", 10, 0, 1), (4, "HP", 20, 50, 5),
        (5, "WD", 20, 100, 4), (6, "WD", 10, 20, 1)]
RAM = [(1, 8, "DELL"), (2, 8, "DELL"), (3, 16, "HP"), (4, 32, "WD"), (5, 4, "WD")]
POD = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 3), (4, 1), (5, 2), (7, 4)]
ROD = [(1, 1), (2, 1), (3, 2), (4, 5)]


@pytest.fixture(scope="module")
def inv(spark):
    return inventory(spark, PHOTO, DISK, RAM, POD, ROD)


def ranked(df, key):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append((r["rank"], r[[c for c in df.columns if c not in (key, "rank")][0]]))
    return {k: [x for _, x in sorted(v)] for k, v in out.items()}


def test_cascade_update(inv, spark):
    mapping = spark.createDataFrame([(1, 10)], "old_id bigint, new_id bigint")
    new_inv, listing = integrity.cascade_update(inv, mapping)
    assert rows(new_inv.photo_on_disk.where("disk_id = 10"), "photo_id") == [(1,), (2,), (4,)]
    assert rows(new_inv.ram_on_disk.where("disk_id = 10"), "ram_id") == [(1,), (2,)]
    assert len(listing.collect()) == 5


def test_cascade_update_collision_fails(inv, spark):
    mapping = spark.createDataFrame([(1, 2)], "old_id bigint, new_id bigint")
    with pytest.raises(integrity.CascadeUpdateError):
        integrity.cascade_update(inv, mapping)


# ---------------------------------------------------------------------------
# changes, each starting from the fixture

def _disk(i, company, speed, free, cost):
    return {"disk_id": i, "manufacturing_company": company, "speed": speed, "free_space": free, "cost_per_byte": cost}


def _photo(i, description="x", size=1):
    return {"photo_id": i, "description": description, "disk_size_needed": size}


CASES = {
    "add_disks": (
        [call(1, "add_disk", disk=_disk(7, "DELL", 10, 10, 10)), call(2, "add_disk", disk=_disk(7, "HP", 1, 1, 1)),
         call(3, "add_disk", disk=_disk(1, "DELL", 0, 10, 10)), call(4, "add_disk", disk=_disk(8, None, 10, 10, 10)),
         call(5, "add_disk", disk=_disk(8, "WD", 10, 0, 10))],
        ["OK", "ALREADY_EXISTS", "BAD_PARAMS", "BAD_PARAMS", "OK"]),
    "delete_photos": (
        [call(1, "delete_photo", photo=_photo(1)), call(2, "delete_photo", photo=_photo(1)),
         call(3, "delete_photo", photo=_photo(99))],
        ["OK", "NOT_EXISTS", "NOT_EXISTS"]),
    "delete_disks": ([call(1, "delete_disk", disk_id=1)], ["OK"]),
    "delete_rams": ([call(1, "delete_ram", ram_id=3)], ["OK"]),
    "add_disks_and_photos": (
        [call(1, "add_disk_and_photo", disk=_disk(7, "WD", 1, 1, 1), photo=_photo(8)),
         call(2, "add_disk_and_photo", disk=_disk(7, "WD", 1, 1, 1), photo=_photo(9)),
         call(3, "add_disk_and_photo", disk=_disk(8, "WD", 1, 1, 1), photo=_photo(9)),
         call(4, "add_disk_and_photo", disk=_disk(9, "WD", 1, 1, 1), photo=_photo(1))],
        ["OK", "ALREADY_EXISTS", "OK", "ALREADY_EXISTS"]),
    "place_photos": (
        [call(i + 1, "add_photo_to_disk", photo=_photo(p, "any", 999), disk_id=d)
         for i, (p, d) in enumerate([(5, 6), (1, 6), (7, 6), (5, 6), (1, 6), (3, 6), (99, 6), (1, 1)])],
        ["OK", "BAD_PARAMS", "OK", "ALREADY_EXISTS", "BAD_PARAMS", "OK", "NOT_EXISTS", "ALREADY_EXISTS"]),
    "remove_photos": (
        [call(1, "remove_photo_from_disk", photo=_photo(2), disk_id=1),
         call(2, "remove_photo_from_disk", photo=_photo(2), disk_id=3)],
        ["OK", "NOT_EXISTS"]),
    "attach_rams": (
        [call(1, "add_ram_to_disk", ram_id=5, disk_id=3), call(2, "add_ram_to_disk", ram_id=1, disk_id=1),
         call(3, "add_ram_to_disk", ram_id=9, disk_id=1)],
        ["OK", "ALREADY_EXISTS", "NOT_EXISTS"]),
    "detach_rams": (
        [call(1, "remove_ram_from_disk", ram_id=3, disk_id=2), call(2, "remove_ram_from_disk", ram_id=3, disk_id=1)],
        ["OK", "NOT_EXISTS"]),
}


@pytest.fixture(scope="module")
def results(spark, inv):
    out = {}
    for name, (calls, _) in CASES.items():
        res = replay(inv, log(spark, calls))
        out[name] = (rows(res.outcomes, "seq", "status", "free_space_after", "n_copies", "n_placements",
                          "n_attachments"), res.inventory)
    return out


@pytest.mark.parametrize("name", list(CASES))
def test_change_statuses(results, name):
    statuses = [r[1] for r in results[name][0]]
    assert statuses == CASES[name][1]


def test_add_disks_inserts_as_sent(results):
    disk = {r["disk_id"]: r["manufacturing_company"] for r in results["add_disks"][1].disk.collect()}
    assert disk[7] == "DELL" and disk[8] == "WD" and len(disk) == 8


def test_delete_photo_returns_space(results):
    out, inv = results["delete_photos"]
    free = {r["disk_id"]: r["free_space"] for r in inv.disk.collect()}
    assert (free[1], free[2], free[3]) == (30, 30, 10)
    assert len(inv.photo_on_disk.collect()) == 6
    assert out[0][3] == 3


def test_delete_disk_cascades(results):
    out, inv = results["delete_disks"]
    assert len(inv.photo_on_disk.collect()) == 6 and len(inv.ram_on_disk.collect()) == 2
    assert out[0][4:] == (3, 2)


def test_delete_ram_cascades(results):
    _, inv = results["delete_rams"]
    assert rows(inv.ram_on_disk.where("disk_id = 2"), "ram_id") == []


def test_pair_insert_reserves_nothing_when_rejected(results):
    _, inv = results["add_disks_and_photos"]
    disks = {r["disk_id"] for r in inv.disk.collect()}
    assert 7 in disks and 8 in disks and 9 not in disks


def test_place_photos_admits_while_room(results):
    out, inv = results["place_photos"]
    assert rows(inv.photo_on_disk.where("disk_id = 6"), "photo_id") == [(3,), (5,), (7,)]
    assert {r["disk_id"]: r["free_space"] for r in inv.disk.collect()}[6] == 0
    assert [r[2] for r in out] == [5, 5, 0, 0, 0, 0, 0, 20]


def test_remove_photo_returns_space(results):
    out, inv = results["remove_photos"]
    free = {r["disk_id"]: r["free_space"] for r in inv.disk.collect()}
    assert free[1] == 40 and free[3] == 0


def test_attach_and_detach(results):
    assert len(results["attach_rams"][1].ram_on_disk.collect()) == 5
    assert len(results["detach_rams"][1].ram_on_disk.collect()) == 3


@pytest.mark.parametrize("kind,make,ids", [
    ("add_disk", lambda i: {"disk": _disk(i, "DELL", 10, 10, 10)}, [1, 2, 3, 1]),
    ("add_ram", lambda i: {"ram": {"ram_id": i, "size": 10, "company": "find minimum value"}}, [1, 2, 3, 3]),
    ("add_photo", lambda i: {"photo": _photo(i, "Tree", 10)}, [1, 2, 3, 3]),
])
def test_inserts_from_empty_tables(spark, kind, make, ids):
    empty = inventory(spark)
    res = replay(empty, log(spark, [call(n + 1, kind, **make(i)) for n, i in enumerate(ids)]))
    assert [r[1] for r in rows(res.outcomes, "seq", "status")] == ["OK", "OK", "OK", "ALREADY_EXISTS"]
