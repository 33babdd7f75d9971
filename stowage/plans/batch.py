"""Batch jobs: each reads the exported tables below a folder, runs one operator,
writes what the job owns, and returns its result as a DataFrame.

Every job takes ``(spark, source_dir)``.  Outputs go to a new folder below the
session's checkpoint root (``spark.checkpoint.dir``), never over the inputs.
A job that writes tables returns its result read back from what it wrote, so
the returned rows are exactly the stored ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import schema as S
from stowage.operators import analytics as A
from stowage.operators import closeness, fitting, history, integrity, lookups, maintained, replication, requests
from stowage.operators.clean import clean_attachments, clean_inventory, clean_placements
from stowage.operators.replay import replay
from stowage.operators.snapshot import snapshot_counts, split_snapshot
from stowage.session import new_run_dir, stage_scope
from stowage.sources.tables import Inventory, read_change_log, read_inventory, read_lookups, write_inventory
from stowage.streaming.replay_stream import resume_change_log


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _stored_result(spark: SparkSession, label: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The written result of an operator that stores stages, without those stages."""
    out = new_run_dir(spark, label)
    with stage_scope(spark):
        return _write(build(), os.path.join(out, "result"))


# ---------------------------------------------------------------------------
# analytics over the clean snapshot

def _inv(spark: SparkSession, src: str) -> Inventory:
    return read_inventory(spark, src)


def avg_photo_size(spark, src):
    return A.avg_photo_size(_inv(spark, src))


def total_ram(spark, src):
    return A.total_ram(_inv(spark, src))


def cost_by_description(spark, src):
    return A.cost_by_description(_inv(spark, src))


def company_exclusive(spark, src):
    return A.company_exclusive(_inv(spark, src))


def disk_has_at_least(spark, src, num: int = 4):
    return A.disk_has_at_least(_inv(spark, src), num)


def disks_with_most_data(spark, src, k: int = 5):
    return A.disks_with_most_data(_inv(spark, src), k)


def conflicting_disks(spark, src):
    return A.conflicting_disks(_inv(spark, src))


def photo_replication(spark, src):
    return A.photo_replication(_inv(spark, src))


def description_report(spark, src):
    return A.description_report(_inv(spark, src))


def exclusivity_violations(spark, src):
    return A.exclusivity_violations(_inv(spark, src))


def photos_fitting_disk(spark, src, k: int = 5):
    return fitting.photos_fitting_disk(_inv(spark, src), k)


def photos_fitting_disk_and_ram(spark, src, k: int = 5):
    return _stored_result(spark, "photos_fitting_disk_and_ram",
                          lambda: fitting.photos_fitting_disk_and_ram(_inv(spark, src), k))


def most_available_disks(spark, src, k: int = 5):
    return fitting.most_available_disks(_inv(spark, src), k)


def most_available_disks_all(spark, src):
    return _stored_result(spark, "most_available_disks_all",
                          lambda: fitting.most_available_disks_all(_inv(spark, src)))


def approx_most_available_disks(spark, src):
    return fitting.approx_most_available_disks(_inv(spark, src))


def disk_dashboard(spark, src):
    return fitting.disk_dashboard(_inv(spark, src))


def close_photos(spark, src):
    return _stored_result(spark, "close_photos", lambda: closeness.close_photos(_inv(spark, src)))


# ---------------------------------------------------------------------------
# lookups

def get_photos(spark, src):
    return lookups.get_photos(read_lookups(spark, src), read_inventory(spark, src).photo)


def get_disks(spark, src):
    return lookups.get_disks(read_lookups(spark, src), read_inventory(spark, src).disk)


def get_rams(spark, src):
    return lookups.get_rams(read_lookups(spark, src), read_inventory(spark, src).ram)


# ---------------------------------------------------------------------------
# integrity

def check_not_null(spark, src):
    return integrity.check_not_null(_inv(spark, src))


def check_predicate(spark, src):
    return integrity.check_predicate(_inv(spark, src), read_change_log(spark, src))


def check_unique(spark, src):
    return integrity.check_unique(_inv(spark, src))


def check_foreign_key(spark, src):
    return integrity.check_foreign_key(_inv(spark, src))


def integrity_report(spark, src):
    return integrity.integrity_report(_inv(spark, src))


def clean_links(spark, src):
    inv = _inv(spark, src)
    out = new_run_dir(spark, "clean_links")
    placements = _write(clean_placements(inv), os.path.join(out, S.PHOTO_ON_DISK))
    attachments = _write(clean_attachments(inv), os.path.join(out, S.RAM_ON_DISK))
    return integrity.clean_links_listing(placements, attachments)


def cascade_delete(spark, src):
    inv = _inv(spark, src)
    pod, rod, removed = integrity.cascade_delete(inv.photo_on_disk, inv.ram_on_disk, read_change_log(spark, src))
    out = new_run_dir(spark, "cascade_delete")
    _write(pod, os.path.join(out, S.PHOTO_ON_DISK))
    _write(rod, os.path.join(out, S.RAM_ON_DISK))
    return _write(removed, os.path.join(out, "removed"))


def cascade_update(spark, src):
    inv = _inv(spark, src)
    new_inv, listing = integrity.cascade_update(inv, integrity.odd_disk_renumbering(inv.disk))
    out = new_run_dir(spark, "cascade_update")
    for name in (S.DISK, S.PHOTO_ON_DISK, S.RAM_ON_DISK):
        _write(new_inv.table(name), os.path.join(out, name))
    return _write(listing, os.path.join(out, "changed_links"))


# ---------------------------------------------------------------------------
# change requests

def validate_change_requests(spark, src):
    """Every call once with its verdict, stored apart by whether it is valid."""
    judged = requests.judge_requests(read_change_log(spark, src))
    stored = _write(judged, os.path.join(new_run_dir(spark, "validate_change_requests"), "calls"), ["valid"])
    return stored.select("seq", "call", F.col("valid").cast("boolean").alias("valid"), "reason")


def classify_requests(spark, src):
    inv = clean_inventory(_inv(spark, src))
    return requests.classify_requests(inv, read_change_log(spark, src))


def count_deletions_dry_run(spark, src):
    inv = clean_inventory(_inv(spark, src))
    return requests.count_deletions(inv, read_change_log(spark, src))


def _replay_job(spark: SparkSession, src: str, label: str, calls: tuple[str, ...] | None,
                columns: list[str]) -> DataFrame:
    inv = clean_inventory(_inv(spark, src))
    log = read_change_log(spark, src)
    if calls is not None:
        log = log.where(F.col("call").isin(*calls))
    out = new_run_dir(spark, label)
    with stage_scope(spark):
        result = replay(inv, log)
        write_inventory(result.inventory, os.path.join(out, "tables"))
        stored = _write(result.outcomes, os.path.join(out, "outcomes"))
    return stored.select(*columns)


def add_photos(spark, src):
    return _replay_job(spark, src, "add_photos", (S.ADD_PHOTO,), ["seq", "status"])


def add_disks(spark, src):
    return _replay_job(spark, src, "add_disks", (S.ADD_DISK,), ["seq", "status"])


def add_rams(spark, src):
    return _replay_job(spark, src, "add_rams", (S.ADD_RAM,), ["seq", "status"])


def delete_photos(spark, src):
    return _replay_job(spark, src, "delete_photos", (S.DELETE_PHOTO,), ["seq", "status", "n_copies"])


def delete_disks(spark, src):
    return _replay_job(spark, src, "delete_disks", (S.DELETE_DISK,),
                       ["seq", "status", "n_placements", "n_attachments"])


def delete_rams(spark, src):
    return _replay_job(spark, src, "delete_rams", (S.DELETE_RAM,), ["seq", "status", "n_attachments"])


def add_disks_and_photos(spark, src):
    return _replay_job(spark, src, "add_disks_and_photos", (S.ADD_DISK_AND_PHOTO,), ["seq", "status"])


def place_photos(spark, src):
    return _replay_job(spark, src, "place_photos", (S.ADD_PHOTO_TO_DISK,), ["seq", "status", "free_space_after"])


def remove_photos(spark, src):
    return _replay_job(spark, src, "remove_photos", (S.REMOVE_PHOTO_FROM_DISK,),
                       ["seq", "status", "free_space_after"])


def attach_rams(spark, src):
    return _replay_job(spark, src, "attach_rams", (S.ADD_RAM_TO_DISK,), ["seq", "status"])


def detach_rams(spark, src):
    return _replay_job(spark, src, "detach_rams", (S.REMOVE_RAM_FROM_DISK,), ["seq", "status"])


def replay_change_log(spark, src, work: str | None = None, calls_per_step: int | None = None):
    """Outcome of every logged call; with a lasting ``work`` folder a stopped run goes on where it was.

    Without one nothing could go on, so the log is applied in one step.
    """
    log = read_change_log(spark, src)
    if work is None:
        work, calls_per_step = new_run_dir(spark, "replay_change_log"), log.count() + 1
    outcomes, _ = resume_change_log(spark, log, work, clean_inventory(_inv(spark, src)), calls_per_step)
    return outcomes.select("seq", "call", "status")


def change_outcome_summary(spark, src):
    outcomes = _replay_job(spark, src, "change_outcome_summary", None, ["seq", "call", "status", "requested_at"])
    return (outcomes.groupBy("call", "status")
            .agg(F.count(F.lit(1)).alias("n_calls"), F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at")))


def disk_state_after_replay(spark, src):
    inv = clean_inventory(_inv(spark, src))
    out = new_run_dir(spark, "disk_state_after_replay")
    with stage_scope(spark):
        result = replay(inv, read_change_log(spark, src))
        paths = write_inventory(result.inventory, os.path.join(out, "tables"))
    disk = spark.read.parquet(paths[S.DISK])
    placed = spark.read.parquet(paths[S.PHOTO_ON_DISK]).groupBy("disk_id").agg(F.count(F.lit(1)).alias("n_photos"))
    rams = spark.read.parquet(paths[S.RAM_ON_DISK]).groupBy("disk_id").agg(F.count(F.lit(1)).alias("n_rams"))
    return (disk.join(placed, "disk_id", "left").join(rams, "disk_id", "left")
            .select("disk_id", F.col("free_space").cast("bigint"),
                    F.coalesce("n_photos", F.lit(0)).cast("bigint").alias("n_photos"),
                    F.coalesce("n_rams", F.lit(0)).cast("bigint").alias("n_rams")))


def disk_version_history(spark, src):
    """When each stay of a disk began and ended, and its free space then."""
    return _stored_result(spark, "disk_version_history", lambda: replay(
        clean_inventory(_inv(spark, src)), read_change_log(spark, src)).disk_versions)


def replay_change_log_at(spark, src, at_seq: int | None = None):
    """All rows of the inventory right after one call, by default the middle one of the log."""
    inv, log = clean_inventory(_inv(spark, src)), read_change_log(spark, src)
    at_seq = history.middle_seq(log) if at_seq is None else at_seq
    out = new_run_dir(spark, "replay_change_log_at")
    with stage_scope(spark):
        state = replay(inv, log.where(F.col("seq") <= F.lit(at_seq))).inventory
        paths = write_inventory(state, os.path.join(out, "tables"))
    return history.list_rows(Inventory(**{n: spark.read.parquet(p) for n, p in paths.items()}))


def export_inventory_changes(spark, src):
    """What a copy of the snapshot must insert, delete and update to match the replayed inventory."""
    inv = clean_inventory(_inv(spark, src))
    return _stored_result(spark, "export_inventory_changes", lambda: history.net_changes(
        inv, replay(inv, read_change_log(spark, src)).inventory))


def _exported_changes(spark: SparkSession, src: str, path: str) -> DataFrame:
    inv = clean_inventory(_inv(spark, src))
    with stage_scope(spark):
        return _write(history.net_changes(inv, replay(inv, read_change_log(spark, src)).inventory), path)


def refresh_inventory_reports(spark, src):
    """Store the storage reports of the clean snapshot, update them from the exported changes, and compare."""
    out = new_run_dir(spark, "refresh_inventory_reports")
    paths = write_inventory(clean_inventory(_inv(spark, src)), os.path.join(out, "snapshot"))
    before = Inventory(**{n: spark.read.parquet(p) for n, p in paths.items()})

    def store(totals: maintained.Totals, label: str) -> tuple[maintained.Totals, DataFrame]:
        stored = maintained.Totals(_write(totals.disk, os.path.join(out, label, "disk_totals")),
                                   _write(totals.description, os.path.join(out, label, "description_totals")))
        return stored, _write(maintained.storage_reports(stored), os.path.join(out, label, "reports"), ["report"])

    totals, old = store(maintained.storage_totals(before), "stored")
    changes = _exported_changes(spark, src, os.path.join(out, "changes"))
    with stage_scope(spark):
        _, new = store(maintained.updated_totals(totals, before, changes), "updated")
    return (old.withColumnRenamed("value", "old_value")
            .join(new.withColumnRenamed("value", "new_value"), ["report", "item"], "full")
            .select("report", "item", "old_value", "new_value"))


def refresh_integrity_report(spark, src):
    """Apply the exported changes to the tables as given, and update their stored integrity report."""
    out, given = new_run_dir(spark, "refresh_integrity_report"), _inv(spark, src)
    stored = _write(integrity.integrity_report(given), os.path.join(out, "stored"))
    changes = _exported_changes(spark, src, os.path.join(out, "changes"))
    paths = write_inventory(history.apply_changes(given, changes), os.path.join(out, "tables"))
    changed = Inventory(**{n: spark.read.parquet(p) for n, p in paths.items()})
    with stage_scope(spark):
        return _write(maintained.updated_integrity(stored, given, changed, changes), os.path.join(out, "updated"))


def lookups_at_request_time(spark, src):
    """Every lookup's answer as of the moment it was made."""
    log = read_change_log(spark, src)
    return _stored_result(spark, "lookups_at_request_time", lambda: history.lookups_at_request_time(
        read_lookups(spark, src), log, replay(clean_inventory(_inv(spark, src)), log)))


def plan_second_copies(spark, src):
    """A disk with room for every copy that a photo of the clean tables lacks to have two."""
    return _stored_result(spark, "plan_second_copies", lambda: replication.plan_second_copies(
        split_snapshot(_inv(spark, src)).clean))


def last_copy_losses(spark, src):
    """Each time a photo lost its last stored copy while the log was applied."""
    inv = clean_inventory(_inv(spark, src))
    return _stored_result(spark, "last_copy_losses", lambda: history.last_copy_losses(
        inv, replay(inv, read_change_log(spark, src))))


# ---------------------------------------------------------------------------
# loading, saving and the store

def load_inventory_snapshot(spark, src):
    split = split_snapshot(_inv(spark, src))
    out = new_run_dir(spark, "load_inventory_snapshot")
    paths = write_inventory(split.clean, os.path.join(out, "clean"))
    split.quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    clean = Inventory(**{n: spark.read.parquet(p) for n, p in paths.items()})
    return snapshot_counts(split.counts, clean, spark.read.parquet(os.path.join(out, "quarantine")))


def save_inventory_version(spark, src, root: str | None = None):
    """Save the tables as the next version below ``root``; a stopped save is completed by the next run."""
    from stowage.sources.catalog import current_version, save_version, version_counts

    root = root or os.path.join(new_run_dir(spark, "save_inventory_version"), "versions")
    save_version(spark, _inv(spark, src), root)
    return version_counts(spark, current_version(spark, root))


def build_lookup_store(spark, src, max_rows: int | None = None):
    """Store the clean entity tables by key range and answer all lookups from it; one row per file."""
    from stowage.sources.lookup_store import answer_from_store, build_store, locate

    clean = split_snapshot(_inv(spark, src)).clean
    max_rows = max_rows or max(1, -(-clean.photo.count() // 16))
    out = new_run_dir(spark, "build_lookup_store")
    ranges = build_store(clean, os.path.join(out, "store"), max_rows)
    located = _write(locate(read_lookups(spark, src), ranges), os.path.join(out, "located"))
    for entity in S.ENTITY_TABLES:
        _write(answer_from_store(spark, os.path.join(out, "store"), located, entity), os.path.join(out, "answers", entity))
    asked = located.groupBy(F.col("entity").alias("table_name"), "part").agg(F.count(F.lit(1)).alias("n"))
    return ranges.join(asked, ["table_name", "part"], "left").select(
        "table_name", "min_id", "max_id", "n_rows", F.coalesce("n", F.lit(0)).alias("n_lookups"))


def _store(spark, label):
    out = new_run_dir(spark, label)
    database = os.path.basename(out).replace("-", "_")
    return database, os.path.join(out, "store")


def create_inventory_tables(spark, src):
    """Create the five tables empty, then import the rows that pass validation."""
    from stowage.sources.catalog import create_tables, describe_import

    database, location = _store(spark, "create_inventory_tables")
    create_tables(spark, database, location)
    return describe_import(spark, database, split_snapshot(_inv(spark, src)).clean)


def clear_inventory_tables(spark, src):
    from stowage.sources.catalog import clear_tables, import_tables

    database, location = _store(spark, "clear_inventory_tables")
    import_tables(spark, src, database, location)
    return clear_tables(spark, database)


def drop_inventory_tables(spark, src):
    from stowage.sources.catalog import drop_tables, import_tables

    database, location = _store(spark, "drop_inventory_tables")
    import_tables(spark, src, database, location)
    return drop_tables(spark, database)


def jdbc_roundtrip(spark, src):
    import uuid

    from stowage.sources.jdbc import roundtrip

    clean = split_snapshot(_inv(spark, src)).clean
    # An in-memory Derby database lives inside this JVM: reachable by this job only.
    url = f"jdbc:derby:memory:inventory_{uuid.uuid4().hex[:8]};create=true"
    return roundtrip(spark, clean, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})


# Disks at or above a speed with how many photos they hold: a parameterised
# statement over the registered inventory tables.
EXAMPLE_SQL = """
SELECT d.disk_id, d.speed, COUNT(l.photo_id) AS n_links
FROM disk d LEFT JOIN photo_on_disk l ON l.disk_id = d.disk_id
WHERE d.speed >= :min_speed
GROUP BY d.disk_id, d.speed
"""


def run_sql(spark, src, text: str = EXAMPLE_SQL, params: dict | None = None):
    """Rows of a statement over the inventory tables, each with the ``row_count`` of all."""
    from stowage.plans.sql import register_inventory, run_sql as run

    register_inventory(_inv(spark, src))
    rows, n = run(spark, text, params if params is not None else {"min_speed": 5400})
    return rows.withColumn("row_count", F.lit(n).cast("bigint"))


def ingest_change_requests(spark, src, work: str | None = None):
    """Every delivered call once, by day; with the same ``work`` folder a stopped run goes on."""
    from stowage.streaming.jobs import store_calls

    read_change_log(spark, src)  # fails on a schema mismatch before any work starts
    calls = store_calls(spark, src, work or new_run_dir(spark, "ingest_change_requests"))
    return calls.select("seq", "requested_at", "call", "day")


def nightly_inventory_report(spark, src):

    out = new_run_dir(spark, "nightly_inventory_report")
    split = split_snapshot(_inv(spark, src))
    paths = write_inventory(split.clean, os.path.join(out, "clean"))
    split.quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    clean = Inventory(**{n: spark.read.parquet(p) for n, p in paths.items()})
    operators = {
        "avg_photo_size": A.avg_photo_size, "total_ram": A.total_ram, "cost_by_description": A.cost_by_description,
        "photos_fitting_disk": fitting.photos_fitting_disk,
        "photos_fitting_disk_and_ram": fitting.photos_fitting_disk_and_ram,
        "company_exclusive": A.company_exclusive, "disk_has_at_least": A.disk_has_at_least,
        "disks_with_most_data": A.disks_with_most_data, "conflicting_disks": A.conflicting_disks,
        "most_available_disks": fitting.most_available_disks, "close_photos": closeness.close_photos,
    }
    rows = []
    for report, operator in operators.items():
        with stage_scope(spark):
            written = _write(operator(clean), os.path.join(out, "reports", report))
        rows.append((report, written.count()))
    return spark.createDataFrame(rows, "report string, n_rows bigint")
