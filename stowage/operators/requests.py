"""Checks on logged change calls that do not apply them.

* ``judge_requests``: a call's own arguments, without looking at stored state.
* ``classify_requests``: the constraint each call would break if it ran alone
  against the clean snapshot.
* ``count_deletions``: what each delete call would remove, as a dry run.

Each call meets the snapshot through equi-joins on its ids (entity keys and
link pairs); counts per id are aggregated before they are joined to calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage import schema as S
from stowage.functions.checks import argument_reason
from stowage.operators.integrity import distinct_calls
from stowage.operators.replay import prepare_calls
from stowage.sources.tables import Inventory


def judge_requests(log: DataFrame) -> DataFrame:
    """Every distinct call of the log with ``valid`` and the ``reason`` why not."""
    return distinct_calls(log).withColumn("reason", argument_reason()).withColumn("valid", F.col("reason").isNull())


def _with_snapshot_facts(calls: DataFrame, inv: Inventory) -> DataFrame:
    """Add presence of the named photo, disk and module, stored size, free space and link presence."""
    photo = inv.photo.select(F.col("photo_id").alias("p_id"), F.lit(True).alias("p_found"),
                             F.col("disk_size_needed").alias("stored_size"))
    disk = inv.disk.select(F.col("disk_id").alias("d_id"), F.lit(True).alias("d_found"),
                           F.col("free_space").alias("stored_free"))
    ram = inv.ram.select(F.col("ram_id").alias("r_id"), F.lit(True).alias("r_found"))
    placed = inv.photo_on_disk.select(F.col("photo_id").alias("p_id"), F.col("disk_id").alias("d_id"),
                                      F.lit(True).alias("placed"))
    attached = inv.ram_on_disk.select(F.col("ram_id").alias("r_id"), F.col("disk_id").alias("d_id"),
                                      F.lit(True).alias("attached"))
    out = (calls.join(photo, "p_id", "left").join(disk, "d_id", "left").join(ram, "r_id", "left")
           .join(placed, ["p_id", "d_id"], "left").join(attached, ["r_id", "d_id"], "left"))
    for c in ("p_found", "d_found", "r_found", "placed", "attached"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    return out


def classify_requests(inv: Inventory, log: DataFrame) -> DataFrame:
    """(seq, call, violation): not_null, check, foreign_key, unique, capacity or null."""
    calls = _with_snapshot_facts(prepare_calls(log), inv)
    c = F.col("call")
    missing = (
        F.when(c.isin(S.DELETE_PHOTO), ~F.col("p_found"))
        .when(c == S.DELETE_DISK, ~F.col("d_found"))
        .when(c == S.DELETE_RAM, ~F.col("r_found"))
        .when(c == S.ADD_PHOTO_TO_DISK, ~(F.col("p_found") & F.col("d_found")))
        .when(c == S.REMOVE_PHOTO_FROM_DISK, ~(F.col("p_found") & F.col("d_found") & F.col("placed")))
        .when(c == S.ADD_RAM_TO_DISK, ~(F.col("r_found") & F.col("d_found")))
        .when(c == S.REMOVE_RAM_FROM_DISK, ~(F.col("r_found") & F.col("d_found") & F.col("attached")))
        .otherwise(F.lit(False))
    )
    taken = (
        F.when(c == S.ADD_PHOTO, F.col("p_found"))
        .when(c == S.ADD_DISK, F.col("d_found"))
        .when(c == S.ADD_RAM, F.col("r_found"))
        .when(c == S.ADD_DISK_AND_PHOTO, F.col("p_found") | F.col("d_found"))
        .when(c == S.ADD_PHOTO_TO_DISK, F.col("placed"))
        .when(c == S.ADD_RAM_TO_DISK, F.col("attached"))
        .otherwise(F.lit(False))
    )
    no_room = (c == S.ADD_PHOTO_TO_DISK) & (F.col("stored_size") > F.col("stored_free"))
    violation = (
        F.when(F.col("reason") == "null_argument", F.lit("not_null"))
        .when(F.col("reason") == "bad_value", F.lit("check"))
        .when(missing, F.lit("foreign_key"))
        .when(taken, F.lit("unique"))
        .when(no_room, F.lit("capacity"))
    )
    return calls.select("seq", "call", violation.alias("violation"))


def count_deletions(inv: Inventory, log: DataFrame) -> DataFrame:
    """(seq, call, n_entity, n_links) for every delete call, against the clean snapshot."""
    calls = (prepare_calls(log.where(F.col("call").isin(S.DELETE_PHOTO, S.DELETE_DISK, S.DELETE_RAM)))
             .select("seq", "call",
                     F.when(F.col("call") == S.DELETE_PHOTO, F.col("p_id"))
                     .when(F.col("call") == S.DELETE_DISK, F.col("d_id"))
                     .otherwise(F.col("r_id")).alias("target"),
                     F.when(F.col("call") == S.DELETE_PHOTO, F.lit(S.PHOTO))
                     .when(F.col("call") == S.DELETE_DISK, F.lit(S.DISK))
                     .otherwise(F.lit(S.RAM)).alias("entity")))
    keys = (inv.photo.select(F.lit(S.PHOTO).alias("entity"), F.col("photo_id").alias("target"))
            .unionByName(inv.disk.select(F.lit(S.DISK).alias("entity"), F.col("disk_id").alias("target")))
            .unionByName(inv.ram.select(F.lit(S.RAM).alias("entity"), F.col("ram_id").alias("target")))
            .withColumn("n_entity", F.lit(1)))
    links = (inv.photo_on_disk.select(F.lit(S.PHOTO).alias("entity"), F.col("photo_id").alias("target"))
             .unionByName(inv.photo_on_disk.select(F.lit(S.DISK).alias("entity"), F.col("disk_id").alias("target")))
             .unionByName(inv.ram_on_disk.select(F.lit(S.RAM).alias("entity"), F.col("ram_id").alias("target")))
             .unionByName(inv.ram_on_disk.select(F.lit(S.DISK).alias("entity"), F.col("disk_id").alias("target")))
             .groupBy("entity", "target").agg(F.count(F.lit(1)).alias("n_links")))
    valid_target = F.col("target").isNotNull() & (F.col("target") > 0)
    return (calls.join(keys, ["entity", "target"], "left").join(links, ["entity", "target"], "left")
            .select("seq", "call",
                    F.when(valid_target, F.coalesce("n_entity", F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("n_entity"),
                    F.when(valid_target, F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("n_links")))
