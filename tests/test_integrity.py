"""Integrity checks and lookups over a tiny inventory with faults, worked out by hand."""

import pytest

from inventory_builder import T0, inventory
from stowage import schema as S
from stowage.operators import integrity, lookups


@pytest.fixture(scope="module")
def faulty(spark):
    return inventory(
        spark,
        photo=[(1, "scan", 4), (2, None, 6)],
        disk=[(10, "Norvale", 1, 100, 2)],
        ram=[(100, 8, "Norvale")],
        pod=[(1, 10), (1, 10), (1, 99), (3, 10), (3, None), (None, 10)],
        rod=[(100, 10), (101, 98)],
    )


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_nulls_are_counted_per_column(faulty):
    found = _rows(integrity.check_not_null(faulty))
    assert len(found) == 15
    assert {r for r in found if r[2]} == {("photo", "description", 1), ("photo_on_disk", "photo_id", 1),
                                          ("photo_on_disk", "disk_id", 1)}


def test_repeated_links_are_found(faulty):
    assert _rows(integrity.check_unique(faulty)) == {("photo_on_disk", 1, 10, 2)}


def test_dangling_ids_are_found(faulty):
    assert _rows(integrity.check_foreign_key(faulty)) == {
        ("photo_on_disk", "photo_id", 3, 2), ("photo_on_disk", "disk_id", 99, 1),
        ("ram_on_disk", "ram_id", 101, 1), ("ram_on_disk", "disk_id", 98, 1)}


def test_lookups_answer_every_request(spark, faulty):
    asked = spark.createDataFrame([(1, T0, "photo", 1), (2, T0, "photo", 9), (3, T0, "photo", None),
                                   (4, T0, "disk", 10), (5, T0, "ram", 10)], S.SCHEMAS[S.LOOKUPS])
    assert _rows(lookups.get_photos(asked, faulty.photo)) == {
        (1, 1, True, "scan", 4), (2, 9, False, None, None), (3, None, False, None, None)}
    assert _rows(lookups.get_disks(asked, faulty.disk)) == {(4, 10, True, "Norvale", 1, 100, 2)}
    assert {r[:3] for r in _rows(lookups.get_rams(asked, faulty.ram))} == {(5, 10, False)}
