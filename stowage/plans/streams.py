"""Streaming jobs as ``(spark, source_dir)`` functions.

Each runs its stream over everything available in a fresh work folder below
the checkpoint root and returns the sink's final contents.  Re-running with
the same work folder resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from stowage import schema as S
from stowage.operators.clean import clean_inventory
from stowage.session import new_run_dir
from stowage.sources.tables import read_inventory
from stowage.streaming import jobs as J
from stowage.streaming.replay_stream import run_change_log


def stream_validate_requests(spark, src, work: str | None = None):
    work = work or new_run_dir(spark, "stream_validate_requests")
    valid, bad = J.run_validate_requests(spark, src, work)
    return (valid.select("seq", "call", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
            .unionByName(bad.select("seq", "call", F.lit(False).alias("valid"), "reason")))


def stream_request_counts(spark, src, work: str | None = None):
    return J.run_request_counts(spark, src, work or new_run_dir(spark, "stream_request_counts"))


def stream_disk_call_counts(spark, src, work: str | None = None):
    return J.run_disk_call_counts(spark, src, work or new_run_dir(spark, "stream_disk_call_counts"))


def stream_lookups(spark, src, work: str | None = None):
    inv = read_inventory(spark, src)
    return J.run_lookups(spark, src, work or new_run_dir(spark, "stream_lookups"), inv.photo, inv.disk, inv.ram)


def stream_change_log(spark, src, work: str | None = None):
    start = clean_inventory(read_inventory(spark, src))
    outcomes, _ = run_change_log(spark, src, work or new_run_dir(spark, "stream_change_log"), start)
    return outcomes.select("seq", "call", "status")


def stream_place_photos(spark, src, work: str | None = None):
    start = clean_inventory(read_inventory(spark, src))
    outcomes, _ = run_change_log(spark, src, work or new_run_dir(spark, "stream_place_photos"), start,
                                 calls=(S.ADD_PHOTO_TO_DISK,))
    return outcomes.select("seq", "status", "free_space_after")
