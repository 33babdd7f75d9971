"""Earlier states of the inventory over a made-up log whose effects are worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from inventory_builder import T0, call, inventory, log, rows, write_tables
from stowage import schema as S
from stowage.operators.clean import clean_inventory
from stowage.plans import batch
from stowage.sources import catalog
from stowage.sources.tables import read_change_log, read_inventory
from stowage.streaming import replay_stream
from stowage.streaming.state import InventoryState


def _photo(i, size=4):
    return {"photo_id": i, "description": "scan", "disk_size_needed": size}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    inv = inventory(
        spark,
        photo=[(1, "scan", 4), (2, "scan", 6)],
        disk=[(10, "Norvale", 1, 100, 2), (11, "Tarnby", 2, 5, 3)],
        ram=[(100, 8, "Norvale")],
        pod=[(1, 10), (1, 10)],
        rod=[(100, 10)],
    )
    new_disk = {"disk_id": 10, "manufacturing_company": "Lune", "speed": 7, "free_space": 50, "cost_per_byte": 1}
    calls = [
        call(1, "add_photo_to_disk", photo=_photo(2), disk_id=10),            # 94 left
        call(2, "add_photo_to_disk", photo=_photo(1), disk_id=11),            # 1 left
        call(3, "add_photo_to_disk", photo=_photo(2), disk_id=11),            # no room
        call(3, "add_photo_to_disk", photo=_photo(2), disk_id=11),
        call(4, "delete_photo", photo=_photo(1)),                             # 98 and 5 left
        call(5, "delete_disk", disk_id=10),
        call(6, "add_disk", disk=new_disk, minutes=1),                        # stamped early
        call(7, "delete_disk", disk_id=99),
    ]
    at = [(1, 0, "disk", 10), (2, 1, "disk", 10), (3, 4, "disk", 11), (4, 4, "photo", 1), (5, 9, "ram", 100),
          (6, 9, "disk", None), (7, 0, "photo", 1)]
    lookups = spark.createDataFrame([(i, T0 + dt.timedelta(minutes=m), e, k) for i, m, e, k in at],
                                    S.SCHEMAS[S.LOOKUPS])
    return write_tables(inv, str(tmp_path_factory.mktemp("history") / "tables"), log(spark, calls), lookups)


def test_disk_versions(spark, source):
    found = batch.disk_version_history(spark, source)
    assert sorted(map(tuple, found.collect())) == [(10, 1, None, 5, 100, 98), (10, 2, 6, None, 50, 50),
                                                   (11, 1, None, None, 5, 5)]


def test_changes_bring_the_snapshot_up_to_date(spark, source):
    found = {(r.table_name, r.id, r.disk_id): tuple(r)[3:] for r in batch.export_inventory_changes(spark, source).collect()}
    gone = ("delete", None, None, None, None, None)
    assert found == {
        ("photo", 1, None): gone, ("photo_on_disk", 1, 10): gone, ("ram_on_disk", 100, 10): gone,
        ("disk", 10, None): ("update", "Lune", None, 7, 50, 1),
    }


def test_state_after_a_call(spark, source):
    def state(at_seq=None):
        return {tuple(r) for r in batch.replay_change_log_at(spark, source, at_seq).collect()}

    before = state(0)
    assert len(before) == 7 and ("disk", 10, None, "Norvale", None, 1, 100, 2) in before
    after = state()  # the fourth of seven calls
    assert {r[:3] for r in before ^ after} == {("photo", 1, None), ("photo_on_disk", 1, 10), ("photo_on_disk", 2, 10),
                                               ("disk", 10, None)}
    assert ("disk", 10, None, "Norvale", None, 1, 98, 2) in after


def test_lookups_see_the_past(spark, source):
    found = {r.lookup_id: tuple(r)[3:] for r in batch.lookups_at_request_time(spark, source).collect()}
    assert found == {
        1: (None, True, "Norvale|1|100|2"),
        2: (6, True, "Lune|7|50|1"),
        3: (6, True, "Tarnby|2|5|3"),
        4: (6, False, None),
        5: (7, True, "8|Norvale"),
        6: (7, False, None),
        7: (None, True, "scan|4"),
    }


def test_stopped_replay_goes_on_after_its_last_step(spark, source, scratch, monkeypatch):
    calls, start = read_change_log(spark, source), clean_inventory(read_inventory(spark, source))
    whole = rows(batch.replay_change_log(spark, source), "seq", "status")
    assert len(whole) == 7
    publish = InventoryState.commit

    def stop_at_second(state, inv, version, *rest):
        if version == 1:
            raise KeyboardInterrupt
        publish(state, inv, version, *rest)

    monkeypatch.setattr(InventoryState, "commit", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        replay_stream.resume_change_log(spark, calls, scratch, start, calls_per_step=4)
    monkeypatch.setattr(InventoryState, "commit", publish)
    assert InventoryState(spark, os.path.join(scratch, "state"), 1).versions() == [0]
    outcomes, inv = replay_stream.resume_change_log(spark, calls, scratch, start, calls_per_step=4)
    assert rows(outcomes, "seq", "status") == whole
    assert rows(inv.disk, "disk_id", "free_space") == [(10, 50), (11, 5)]
    assert rows(batch.replay_change_log(spark, source, scratch), "seq", "status") == whole
    late = calls.where("seq = 7").withColumn("seq", F.lit(0).cast("long"))
    with pytest.raises(replay_stream.OutOfOrderCall):
        replay_stream.resume_change_log(spark, calls.union(late), scratch, start)


def test_tables_are_created_empty_once(spark, source, scratch):
    found = rows(batch.create_inventory_tables(spark, source), "table_name", "position", "column_name", "data_type",
                 "n_created", "n_imported")
    assert len(found) == 15 and found[:2] == [("disk", 1, "disk_id", "bigint", 0, 2),
                                              ("disk", 2, "manufacturing_company", "string", 0, 2)]
    assert ("photo_on_disk", 2, "disk_id", "bigint", 0, 1) in found
    database = "twice_" + os.path.basename(scratch).replace("-", "_")
    catalog.create_tables(spark, database, os.path.join(scratch, "store"))
    spark.sql(f"INSERT INTO {database}.ram VALUES (1, 2, 'x')")
    with pytest.raises(ValueError):
        catalog.create_tables(spark, database, os.path.join(scratch, "store"))
    assert spark.table(f"{database}.ram").count() == 1
