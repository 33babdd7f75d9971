"""Streaming jobs end with the batch results, across restarts and repeated deliveries.

The log is split into several files (made up from the exported log) that
arrive one per micro-batch; the stream is stopped after the first files and
restarted on the same checkpoint when the rest arrive.
"""

import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from inventory_builder import call, inventory, log, rows
from stowage import schema as S
from stowage.operators.clean import clean_inventory
from stowage.operators.replay import replay
from stowage.operators.requests import judge_requests
from stowage.sources.tables import read_change_log, read_inventory
from stowage.streaming import jobs as J
from stowage.streaming.replay_stream import run_change_log


def _split_log(spark, src, folder, parts):
    """Write the log as ``parts`` files in file order, each repeating a few rows of the one before."""
    log = read_change_log(spark, src).orderBy("seq").collect()
    size = len(log) // parts + 1
    chunks = [log[i:i + size] for i in range(0, len(log), size)]
    paths = []
    for i, chunk in enumerate(chunks):
        again = chunks[i - 1][-3:] if i else []
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        spark.createDataFrame(chunk + again, S.CHANGE_REQUESTS_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(target):
            for name in os.listdir(p):
                if name.endswith(".parquet"):
                    shutil.copy(os.path.join(p, name), target)


def test_validate_stream_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    paths = _split_log(spark, src, os.path.join(scratch, "parts"), 4)
    root = os.path.join(scratch, "in")
    inbox = os.path.join(root, S.CHANGE_REQUESTS)
    work = os.path.join(scratch, "work")
    _arrive(paths, inbox, 2)
    J.run_validate_requests(spark, root, work, files_per_trigger=1)
    _arrive(paths, inbox, 4)
    valid, bad = J.run_validate_requests(spark, root, work, files_per_trigger=1)
    got = sorted([(r.seq, True, None) for r in valid.collect()] + [(r.seq, False, r.reason) for r in bad.collect()])
    exp = sorted((r.seq, r.valid, r.reason) for r in judge_requests(read_change_log(spark, src)).collect())
    assert got == exp


def test_request_counts_stream_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    paths = _split_log(spark, src, os.path.join(scratch, "parts"), 3)
    root = os.path.join(scratch, "in")
    inbox = os.path.join(root, S.CHANGE_REQUESTS)
    work = os.path.join(scratch, "work")
    _arrive(paths, inbox, 1)
    J.run_request_counts(spark, root, work, files_per_trigger=1)
    _arrive(paths, inbox, 3)
    got = {(r.window_start, r.call): r.n_calls for r in J.run_request_counts(spark, root, work, 1).collect()}
    calls = read_change_log(spark, src).dropDuplicates(["seq"])
    exp = {(r.w, r.call): r.n for r in calls.groupBy(F.window("requested_at", "1 hour").start.alias("w"), "call")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == exp


def test_change_log_stream_matches_batch(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    paths = _split_log(spark, src, os.path.join(scratch, "parts"), 3)
    root = os.path.join(scratch, "in")
    inbox = os.path.join(root, S.CHANGE_REQUESTS)
    work = os.path.join(scratch, "work")
    start = clean_inventory(read_inventory(spark, src))
    _arrive(paths, inbox, 1)
    run_change_log(spark, root, work, start, files_per_trigger=1)
    _arrive(paths, inbox, 3)
    outcomes, tables = run_change_log(spark, root, work, start, files_per_trigger=1)
    batch = replay(start, read_change_log(spark, src))
    assert sorted((r.seq, r.status) for r in outcomes.collect()) == \
        sorted((r.seq, r.status) for r in batch.outcomes.collect())
    for name in (S.PHOTO_ON_DISK, S.RAM_ON_DISK):
        assert sorted(tables.table(name).collect()) == sorted(batch.inventory.table(name).collect())
    assert sorted((r.disk_id, r.free_space) for r in tables.disk.collect()) == \
        sorted((r.disk_id, r.free_space) for r in batch.inventory.disk.collect())


def test_calls_count_however_late_they_arrive(spark, scratch):
    """Made-up calls: one stamped 20 days before the others arrives last, with a repeat of an earlier one."""
    def call(seq, day):
        return (seq, datetime(2026, 3, day, 10), S.DELETE_DISK, None, None, None, 7, None)

    root, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    first, late = os.path.join(scratch, "first"), os.path.join(scratch, "late")
    for path, rows in ((first, [call(2, 25), call(3, 26), call(3, 26)]), (late, [call(1, 5), call(2, 25)])):
        spark.createDataFrame(rows, S.CHANGE_REQUESTS_SCHEMA).coalesce(1).write.parquet(path)
    for arrived in (1, 2):
        _arrive([first, late], os.path.join(root, S.CHANGE_REQUESTS), arrived)
        counts = {name: run(spark, root, os.path.join(work, name)).collect() for name, run in {
            "hours": J.run_request_counts, "disks": J.run_disk_call_counts, "calls": J.store_calls}.items()}
        valid, bad = J.run_validate_requests(spark, root, os.path.join(work, "valid"))
        assert sorted(r.seq for r in valid.collect()) == ([2, 3] if arrived == 1 else [1, 2, 3])
        assert bad.count() == 0
    assert sorted((r.window_start.day, r.n_calls) for r in counts["hours"]) == [(5, 1), (25, 1), (26, 1)]
    assert sorted((r.disk_id, r.day.day, r.n_calls) for r in counts["disks"]) == [(7, 5, 1), (7, 25, 1), (7, 26, 1)]
    assert sorted(r.seq for r in counts["calls"]) == [1, 2, 3]


def test_a_batch_rewrites_only_what_it_touches(spark, scratch):
    """Made-up calls on a small inventory: each file places or deletes one thing."""
    start = inventory(spark, photo=[(p, "scan", 4) for p in range(1, 40)], disk=[(d, "Norvale", 1, 50, 1) for d in range(1, 40)],
                      ram=[(r, 8, "Norvale") for r in range(1, 40)], pod=[(p, p) for p in range(1, 30)], rod=[(5, 6), (7, 8)])
    files = [[call(1, "add_photo_to_disk", photo={"photo_id": 3, "description": "", "disk_size_needed": 0}, disk_id=9)],
             [call(2, "delete_ram", ram_id=5)], [call(3, "delete_disk", disk_id=77)]]
    paths = []
    for i, calls in enumerate(files):
        paths.append(os.path.join(scratch, f"file-{i}"))
        log(spark, calls).coalesce(1).write.parquet(paths[-1])
    inbox = os.path.join(scratch, "in", S.CHANGE_REQUESTS)
    _arrive(paths, inbox, 3)
    for i in range(3):  # files are read in order of their age
        os.utime(os.path.join(inbox, f"file-{i}"), (1_000_000 + i, 1_000_000 + i))
    work = os.path.join(scratch, "work")
    outcomes, tables = run_change_log(spark, os.path.join(scratch, "in"), work, start, files_per_trigger=1)
    assert rows(outcomes, "seq", "status") == [(1, "OK"), (2, "OK"), (3, "NOT_EXISTS")]
    assert rows(tables.photo_on_disk, "photo_id", "disk_id") == sorted([(p, p) for p in range(1, 30)] + [(3, 9)])
    assert rows(tables.ram_on_disk, "ram_id", "disk_id") == [(7, 8)]
    assert rows(tables.disk.where("disk_id in (8, 9)"), "disk_id", "free_space") == [(8, 50), (9, 46)]
    assert tables.ram.count() == 38

    def written(batch):
        found = {}
        for table in S.INVENTORY_TABLES:
            path = os.path.join(work, "state", table, f"v={batch}")
            found[table] = sum(n.startswith("bucket=") for n in os.listdir(path)) if os.path.exists(path) else 0
        return found

    nothing = dict.fromkeys(S.INVENTORY_TABLES, 0)
    assert written(0) == nothing | {S.DISK: 1, S.PHOTO_ON_DISK: 1}
    assert written(1)[S.RAM] <= 1 and written(1) | {S.RAM: 0, S.RAM_ON_DISK: 0} == nothing
    assert written(2) == nothing
