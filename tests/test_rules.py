"""Range checks, single-call verdicts, cascades, dry runs and ad-hoc SQL, worked out by hand on made-up rows."""

import os

import pytest

from inventory_builder import call, inventory, log, rows, write_tables
from stowage.operators import integrity, requests
from stowage.operators.clean import clean_inventory
from stowage.plans import batch


def _photo(i, size=4):
    return {"photo_id": i, "description": "scan", "disk_size_needed": size}


@pytest.fixture()
def inv(spark):
    return inventory(
        spark, photo=[(1, "scan", 4), (2, "scan", 6)], disk=[(10, "Norvale", 7200, 5, 2), (11, "Tarnby", 5400, 100, 3)],
        ram=[(100, 8, "Norvale")], pod=[(1, 10), (1, 10), (2, 11), (None, 10), (7, 11)], rod=[(100, 10), (None, 11)])


def test_range_checks(spark):
    bad = inventory(spark, photo=[(0, "x", -1), (5, "x", 0), (None, "x", 3)], disk=[(1, "x", 0, -5, 1)], ram=[(2, 1, "x")])
    calls = log(spark, [
        call(1, "add_photo", photo=_photo(-3, 0)), call(1, "add_photo", photo=_photo(-3, 0)),
        call(2, "delete_disk", disk_id=0), call(3, "delete_ram", ram_id=None), call(4, "delete_ram", ram_id=6)])
    assert rows(integrity.check_predicate(bad, calls), "source", "row_key", "column_name", "value") == [
        ("change_requests", 1, "photo.photo_id", -3), ("change_requests", 2, "disk_id", 0), ("disk", 1, "free_space", -5),
        ("disk", 1, "speed", 0), ("photo", 0, "disk_size_needed", -1), ("photo", 0, "photo_id", 0)]


def test_calls_judged_alone(spark, inv):
    cases = [
        (call(1, "add_photo", photo=_photo(1)), "unique"), (call(2, "add_photo", photo=_photo(3)), None),
        (call(3, "add_photo", photo=None), "not_null"), (call(4, "add_photo", photo=_photo(3, -1)), "check"),
        (call(5, "add_photo_to_disk", photo=_photo(2), disk_id=10), "capacity"),  # 6 into 5
        (call(6, "add_photo_to_disk", photo=_photo(1), disk_id=10), "unique"),
        (call(7, "add_photo_to_disk", photo=_photo(1), disk_id=11), None),
        (call(8, "remove_photo_from_disk", photo=_photo(1), disk_id=11), "foreign_key"),  # call 7 has no effect
        (call(9, "delete_disk", disk_id=12), "foreign_key"), (call(10, "delete_disk", disk_id=10), None),
        (call(11, "add_ram_to_disk", ram_id=100, disk_id=10), "unique"),
    ]
    judged = requests.classify_requests(clean_inventory(inv), log(spark, [c for c, _ in cases]))
    assert {r.seq: r.violation for r in judged.collect()} == {c[0]: want for c, want in cases}


def test_deletes_take_links_along(spark, inv):
    calls = log(spark, [call(1, "delete_photo", photo=_photo(1)), call(2, "delete_disk", disk_id=11), call(3, "delete_ram", ram_id=5)])
    photos, rams, removed = integrity.cascade_delete(inv.photo_on_disk, inv.ram_on_disk, calls)
    assert [tuple(r) for r in photos.collect()] == [(None, 10)]
    assert [tuple(r) for r in rams.collect()] == [(100, 10)]
    assert {tuple(r) for r in removed.collect()} == {
        ("photo_on_disk", 1, 10, 2), ("photo_on_disk", 2, 11, 1), ("photo_on_disk", 7, 11, 1), ("ram_on_disk", None, 11, 1)}


def test_jobs_over_a_whole_log(spark, inv, scratch):
    calls = log(spark, [call(1, "add_photo_to_disk", photo=_photo(1), disk_id=11), call(2, "delete_photo", photo=_photo(2)),
                        call(3, "delete_photo", photo=_photo(2)), call(4, "delete_ram", ram_id=100)])
    source = write_tables(inv, os.path.join(scratch, "tables"), calls)
    assert rows(batch.change_outcome_summary(spark, source), "call", "status", "n_calls") == [
        ("add_photo_to_disk", "OK", 1), ("delete_photo", "NOT_EXISTS", 1), ("delete_photo", "OK", 1), ("delete_ram", "OK", 1)]
    # Photo 2 gives back its 6, photo 1 takes 4.
    assert rows(batch.disk_state_after_replay(spark, source), "disk_id", "free_space", "n_photos", "n_rams") == [
        (10, 5, 1, 0), (11, 102, 1, 0)]


def test_sql_with_parameters(spark, inv, scratch):
    source = write_tables(inv, os.path.join(scratch, "tables"))
    assert rows(batch.run_sql(spark, source), "disk_id", "speed", "n_links", "row_count") == [(10, 7200, 2, 2), (11, 5400, 2, 2)]
    found = batch.run_sql(spark, source, "SELECT photo_id FROM photo WHERE description = :what", {"what": "scan' OR 'a' = 'a"})
    assert found.columns == ["photo_id", "row_count"] and found.collect() == []
