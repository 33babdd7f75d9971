"""Apply the change log as it streams in, with the batch replay's outcomes and tables.

Each micro-batch is applied by the set-based replay (``operators.replay``) to
the inventory left by the previous batch.  The job's work folder holds

    state/                  the tables after each batch (``streaming.state``)
    outcomes/batch_id=<n>   one row per call applied in the batch

A batch that stops half-way is simply run again over the same previous version,
and its folders are overwritten.  Calls enter the log in ascending seq; a delivery
whose seq is not above the last applied one is a repeat and is skipped,
after checking that it was indeed applied before.

``resume_change_log`` applies a log that is already complete in the same way, in
steps, so that a stopped run goes on after its last step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.replay import replay
from stowage.session import stage_scope
from stowage.sources.tables import Inventory
from stowage.streaming.jobs import _read_batches, _run, read_log_stream
from stowage.streaming.state import InventoryState

# A resumable run takes at most this many steps, of at least this many calls.
STEPS, LEAST_CALLS = 16, 5_000
_OUTCOMES = ("seq bigint, call string, requested_at timestamp, status string, n_copies bigint, "
             "n_placements bigint, n_attachments bigint, free_space_after bigint")


class OutOfOrderCall(RuntimeError):
    """A call arrived after a call with a higher seq had been applied."""


def run_change_log(spark: SparkSession, src: str, work: str, start: Inventory,
                   calls: tuple[str, ...] | None = None, files_per_trigger: int | None = None
                   ) -> tuple[DataFrame, Inventory]:
    """Apply the streamed log to ``start`` (a clean inventory); returns (outcomes, current tables)."""
    state = InventoryState(spark, os.path.join(work, "state"))
    if not state.versions():
        state.commit(start, -1, -1)
    stream = read_log_stream(spark, src, files_per_trigger=files_per_trigger)
    if calls is not None:
        stream = stream.where(F.col("call").isin(*calls))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in state.versions():
            return  # applied before a restart; its version is already published
        base = max(v for v in state.versions() if v < batch_id)
        inv, applied = state.load(base)
        batch = batch.persist()
        _check_repeats(spark, os.path.join(work, "outcomes"), batch, applied)
        new = batch.where(F.col("seq") > applied)
        top = new.agg(F.max("seq")).first()[0]
        if top is not None:
            _apply_calls(state, work, inv, new, batch_id, int(top), base)
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(apply), os.path.join(work, "checkpoint"))
    return _applied_so_far(state, work)


def resume_change_log(spark: SparkSession, log: DataFrame, work: str, start: Inventory,
                      calls_per_step: int | None = None) -> tuple[DataFrame, Inventory]:
    """Apply the calls of ``log`` that ``work`` doesn't hold yet; returns (all outcomes, current tables).

    ``start``, a clean inventory, is where the first run begins.  A stop loses
    the step it hits, of about ``calls_per_step`` calls: by default a sixteenth
    of the log, but at least 5,000 calls.
    """
    # Nearly every step changes every bucket, so there is only one.
    state = InventoryState(spark, os.path.join(work, "state"), buckets=1)
    version, inv, applied = -1, start, -1
    if state.versions():
        version = state.versions()[-1]
        inv, applied = state.load(version)
        _check_repeats(spark, os.path.join(work, "outcomes"), log, applied)
    if calls_per_step is None:
        calls_per_step = max(LEAST_CALLS, -(-log.count() // STEPS))
    while True:
        left = log.where(F.col("seq") > applied)
        n = left.count()
        if not n and version >= 0:
            return _applied_so_far(state, work)
        share = min(1.0, calls_per_step / max(n, 1))
        top = left.agg(F.percentile_approx("seq", share) if share < 1 else F.max("seq")).first()[0]
        top = applied if top is None else int(top)  # an empty log is one empty step
        version += 1
        _apply_calls(state, work, inv, left.where(F.col("seq") <= top), version, top)
        inv, applied = state.load(version)


def _check_repeats(spark: SparkSession, outcomes_dir: str, calls: DataFrame, applied: int) -> None:
    """Fail if a call at or below the last applied seq was never applied."""
    repeats = calls.where(F.col("seq") <= applied).select("seq").distinct()
    if applied >= 0 and not repeats.isEmpty():
        done = _read_batches(spark, outcomes_dir, "seq bigint").select("seq")
        if not repeats.join(done, "seq", "left_anti").isEmpty():
            raise OutOfOrderCall("a call arrived below the last applied seq")


def _apply_calls(state: InventoryState, work: str, inv: Inventory, calls: DataFrame, version: int, top: int,
                 base: int | None = None) -> None:
    """Apply ``calls``, the highest of which is ``top``, to ``inv`` and publish the result as ``version``.

    Given the version ``base`` that ``inv`` is, only the buckets that changed are written.
    """
    with stage_scope(state.spark):
        result = replay(inv, calls)
        result.outcomes.select("seq", "call", "requested_at", "status", "n_copies", "n_placements",
                               "n_attachments", "free_space_after") \
            .write.mode("overwrite").parquet(os.path.join(work, "outcomes", f"batch_id={version}"))
        changed = None if base is None else state.changed_buckets(result)
        state.commit(result.inventory, version, top, base, changed)


def _applied_so_far(state: InventoryState, work: str) -> tuple[DataFrame, Inventory]:
    """The outcomes of all published versions, and the tables of the last."""
    versions = state.versions()
    inv, _ = state.load(versions[-1])
    outcomes = _read_batches(state.spark, os.path.join(work, "outcomes"), _OUTCOMES)
    return outcomes.where(F.col("batch_id").isin([v for v in versions if v >= 0])).drop("batch_id"), inv
