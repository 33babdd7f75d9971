"""Builds small inventories and change logs in memory for tests."""

from __future__ import annotations

import datetime as dt
import os

from stowage import schema as S
from stowage.sources.tables import Inventory

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def inventory(spark, photo=(), disk=(), ram=(), pod=(), rod=()) -> Inventory:
    return Inventory(
        photo=spark.createDataFrame(list(photo), S.PHOTO_SCHEMA),
        disk=spark.createDataFrame(list(disk), S.DISK_SCHEMA),
        ram=spark.createDataFrame(list(ram), S.RAM_SCHEMA),
        photo_on_disk=spark.createDataFrame(list(pod), S.PHOTO_ON_DISK_SCHEMA),
        ram_on_disk=spark.createDataFrame(list(rod), S.RAM_ON_DISK_SCHEMA),
    )


def call(seq, kind, photo=None, disk=None, ram=None, disk_id=None, ram_id=None, minutes=None):
    at = T0 + dt.timedelta(minutes=seq if minutes is None else minutes)
    return (seq, at, kind, photo, disk, ram, disk_id, ram_id)


def log(spark, calls):
    return spark.createDataFrame(list(calls), S.CHANGE_REQUESTS_SCHEMA)


def write_tables(inv: Inventory, folder: str, log_df=None, lookups_df=None) -> str:
    for name, df in inv.items():
        df.coalesce(1).write.parquet(os.path.join(folder, name))
    if log_df is not None:
        log_df.coalesce(1).write.parquet(os.path.join(folder, S.CHANGE_REQUESTS))
    if lookups_df is not None:
        lookups_df.coalesce(1).write.parquet(os.path.join(folder, S.LOOKUPS))
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
