"""Structured Streaming jobs over the change log and the lookup log.

Each job reads its log as a stream of Parquet files, keeps its progress and
state in a checkpoint below the session's checkpoint root, and writes to
sinks that a restart cannot duplicate:

* file sinks (exactly-once through the sink's commit log), or
* ``foreachBatch`` writes into a folder named by the batch id, overwritten
  when a batch is re-run after a failure, so a replayed batch replaces itself.

``run_*`` functions start a query, process everything available
(``availableNow``) and return the sink's contents; a later call with the same
checkpoint resumes where the previous one stopped.

Repeated deliveries of a seq are identical rows, so they share a day.  Each
micro-batch is compared with the stored calls of its own days only, which needs
neither growing state nor a limit on how late a call may arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowage import schema as S
from stowage.functions.checks import argument_reason, call_disk_id, utc_day
from stowage.operators.lookups import lookup_any
from stowage.sources import fs

# What the stored calls have besides the log's columns; all but the reason are partitions.
_ADDED = (StructType().add("reason", "string").add("batch_id", "long").add("malformed", "boolean")
          .add("day", "date"))


def stream_path(spark: SparkSession, src: str, name: str) -> str:
    """Streaming source path for a table: its folder, or its single file as a one-file glob."""
    folder = os.path.join(src, name)
    if fs.exists(spark, folder):
        return folder
    # A character class makes the path a glob that matches exactly this file.
    return os.path.join(src, f"{name}.parque[t]")


def read_log_stream(spark: SparkSession, src: str, name: str = S.CHANGE_REQUESTS,
                    files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, src, name))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    if not any(n.startswith("batch_id=") for n in fs.list_names(spark, out)):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.parquet(out)


def _stored_calls(spark: SparkSession, table: str) -> DataFrame:
    schema = StructType([*S.SCHEMAS[S.CHANGE_REQUESTS].fields, *_ADDED.fields])
    return spark.read.schema(schema).parquet(table)


def store_calls(spark: SparkSession, src: str, work: str, files_per_trigger: int | None = None,
                count: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every call exactly once, however late or often it is delivered.

    ``count``, if given, is applied to the new calls of each batch; its rows go to
    ``counts`` below ``work``, one folder a batch.

    The table below ``work`` is partitioned by batch, by whether the call's
    arguments are malformed (``reason`` says why) and by day.  A later run with
    the same ``work`` goes on where the last one stopped.
    """
    table = os.path.join(work, "calls")

    def add(df: DataFrame, batch_id: int) -> None:
        new = df.dropDuplicates(["seq"]).withColumn("day", utc_day(F.col("requested_at")))
        if fs.exists(spark, table):
            days = {r.day for r in new.select("day").distinct().collect()}
            same_day = F.col("day").isin(days - {None}) | (F.col("day").isNull() & F.lit(None in days))
            known = _stored_calls(df.sparkSession, table).where((F.col("batch_id") != batch_id) & same_day).select("seq")
            new = new.join(known, "seq", "left_anti")
        judged = new.withColumn("reason", argument_reason()).withColumn("malformed", F.col("reason").isNotNull())
        judged.write.mode("overwrite").partitionBy("malformed", "day").parquet(os.path.join(table, f"batch_id={batch_id}"))
        if count is not None:
            stored = _stored_calls(df.sparkSession, table).where(F.col("batch_id") == batch_id)
            count(stored).write.mode("overwrite").parquet(os.path.join(work, "counts", f"batch_id={batch_id}"))

    _run(read_log_stream(spark, src, files_per_trigger=files_per_trigger).writeStream.foreachBatch(add),
         os.path.join(work, "checkpoint"))
    return _stored_calls(spark, table)


# ---------------------------------------------------------------------------

def run_validate_requests(spark: SparkSession, src: str, work: str, files_per_trigger: int | None = None
                          ) -> tuple[DataFrame, DataFrame]:
    """Route each call to the valid or the quarantined part of the stored calls; returns both."""
    calls = store_calls(spark, src, work, files_per_trigger)
    return calls.where("not malformed").drop("reason"), calls.where("malformed")


def run_request_counts(spark: SparkSession, src: str, work: str, files_per_trigger: int | None = None
                       ) -> DataFrame:
    """(window_start, call, n_calls) per UTC hour; late calls count in their hour.

    Each batch adds the counts of its own calls, so old calls are never read again.
    """
    store_calls(spark, src, work, files_per_trigger, lambda calls: calls.groupBy(
        F.window("requested_at", "1 hour").start.alias("window_start"), "call").agg(F.count(F.lit(1)).alias("n_calls")))
    return (_read_batches(spark, os.path.join(work, "counts"), "window_start timestamp, call string, n_calls bigint")
            .groupBy("window_start", "call").agg(F.sum("n_calls").alias("n_calls")))


def run_disk_call_counts(spark: SparkSession, src: str, work: str, files_per_trigger: int | None = None
                         ) -> DataFrame:
    """(disk_id, day, n_calls, n_placements) for every disk named by a call, added up batch by batch."""
    store_calls(spark, src, work, files_per_trigger, lambda calls: (
        calls.withColumn("disk_id", call_disk_id()).where(F.col("disk_id").isNotNull()).groupBy("disk_id", "day")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("call") == S.ADD_PHOTO_TO_DISK).alias("n_placements"))))
    schema = "disk_id bigint, day date, n_calls bigint, n_placements bigint"
    return (_read_batches(spark, os.path.join(work, "counts"), schema).groupBy("disk_id", "day")
            .agg(F.sum("n_calls").alias("n_calls"), F.sum("n_placements").alias("n_placements")))


def run_lookups(spark: SparkSession, src: str, work: str, photo: DataFrame, disk: DataFrame, ram: DataFrame,
                files_per_trigger: int | None = None) -> DataFrame:
    """Answer lookups as they arrive; the file sink's commit log keeps each answer once."""
    asked = read_log_stream(spark, src, S.LOOKUPS, files_per_trigger)
    answers = lookup_any(asked, photo, disk, ram)
    out = os.path.join(work, "answers")
    _run(answers.writeStream.format("parquet").option("path", out), os.path.join(work, "checkpoint"))
    return spark.read.parquet(out)
