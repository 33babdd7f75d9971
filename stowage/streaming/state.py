"""The inventory as the state of a stream: a batch rewrites only the buckets it changed.

Every table is cut into buckets by the hash of a disk or another entity's id.  A
version names, for each bucket, the earlier version that wrote it last:

    <table>/v=<version>/bucket=<n>   rows of a bucket, as of that version
    versions/<version>               written last: which version each bucket is in

A version counts only once its file in ``versions`` exists, so a batch that
stops half-way changes nothing; when it is run again, it overwrites its own folders.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage import schema as S
from stowage.operators.replay import INIT_VERSION, ReplayResult
from stowage.sources import fs
from stowage.sources.tables import Inventory

BUCKETS = 64
# Links lie with their disk.
_KEYS = {S.PHOTO: "photo_id", S.DISK: "disk_id", S.RAM: "ram_id", S.PHOTO_ON_DISK: "disk_id", S.RAM_ON_DISK: "disk_id"}


def _stored_schema(table: str) -> T.StructType:
    """The declared columns; returned space can lift ``free_space`` beyond an INT."""
    return T.StructType([T.StructField(f.name, T.LongType() if f.name == "free_space" else f.dataType)
                         for f in S.SCHEMAS[table].fields])


@dataclass(frozen=True)
class InventoryState:
    """The versions of an inventory below ``folder``, in ``buckets`` buckets a table."""

    spark: SparkSession
    folder: str
    buckets: int = BUCKETS

    def versions(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, os.path.join(self.folder, "versions"))
                      if n.removeprefix("-").isdigit())

    def _entry(self, version: int) -> dict:
        return json.loads(fs.read_text(self.spark, os.path.join(self.folder, "versions", str(version))))

    def load(self, version: int) -> tuple[Inventory, int]:
        """The tables of a version, and the highest seq applied by then."""
        entry, tables = self._entry(version), {}
        for table, written in entry["tables"].items():
            paths = [os.path.join(self.folder, table, f"v={v}", f"bucket={b}") for b, v in written.items()]
            schema = _stored_schema(table)
            tables[table] = (self.spark.read.schema(schema).parquet(*paths) if paths
                             else self.spark.createDataFrame([], schema))
        return Inventory(**tables), entry["max_seq"]

    def _bucket(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key), F.lit(self.buckets)).cast("int")

    def changed_buckets(self, result: ReplayResult) -> dict[str, set[int]]:
        """The buckets of each table in which the replayed calls changed a row."""
        entities = result.timeline.where(F.col("seq") > INIT_VERSION)
        keys = [entities.select(F.col("ent").alias("table"), "key"),
                result.free_space.select(F.lit(S.DISK).alias("table"), F.col("disk_id").alias("key")),
                result.placements.select(F.lit(S.PHOTO_ON_DISK).alias("table"), F.col("disk_id").alias("key")),
                result.attachments.select(F.lit(S.RAM_ON_DISK).alias("table"), F.col("disk_id").alias("key"))]
        changed = keys[0].unionByName(keys[1]).unionByName(keys[2]).unionByName(keys[3])
        out: dict[str, set[int]] = {table: set() for table in S.INVENTORY_TABLES}
        for table, bucket in changed.select("table", self._bucket("key")).distinct().collect():
            out[table].add(bucket)
        return out

    def commit(self, inv: Inventory, version: int, max_seq: int, base: int | None = None,
               changed: dict[str, set[int]] | None = None) -> None:
        """Publish ``inv`` as ``version``; with ``changed``, only those buckets differ from version ``base``."""
        tables = self._entry(base)["tables"] if base is not None else {table: {} for table in S.INVENTORY_TABLES}
        for table, df in inv.items():
            buckets = range(self.buckets) if changed is None else sorted(changed[table])
            kept = {b: v for b, v in tables[table].items() if int(b) not in buckets}
            if buckets:
                path = os.path.join(self.folder, table, f"v={version}")
                self._write(df.select([F.col(f.name).cast(f.dataType) for f in _stored_schema(table).fields]), table, buckets, path)
                kept |= {n.removeprefix("bucket="): version for n in fs.list_names(self.spark, path) if n.startswith("bucket=")}
            tables[table] = kept
        fs.publish_text(self.spark, os.path.join(self.folder, "versions", str(version)),
                        json.dumps({"max_seq": max_seq, "tables": tables}))

    def _write(self, df: DataFrame, table: str, buckets: list[int] | range, path: str) -> None:
        rows = df.withColumn("bucket", self._bucket(_KEYS[table]))
        if len(buckets) < self.buckets:
            rows = rows.where(F.col("bucket").isin(list(buckets)))
        if self.buckets > 1:
            rows = rows.hint("rebalance", "bucket")  # few files a bucket, and large buckets in several tasks
        rows.write.mode("overwrite").partitionBy("bucket").parquet(path)
