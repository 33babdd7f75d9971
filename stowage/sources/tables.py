"""Parquet sources and sinks for the inventory tables.

Tables are read with their declared schema, never an inferred one.  Before the
scan is planned, the file footer's schema is compared with the declaration;
a missing column, an extra column or a changed type raises ``SchemaMismatch``.
Reading with an explicit schema keeps column pruning and filter pushdown
working: a query that needs two columns reads two columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stowage import schema as S
from stowage.sources import fs


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    """Path of one table below a folder: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    return single if fs.exists(SparkSession.active(), single) else os.path.join(root, name)


def _strip_nullability(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    found_cols = {f.name: f.dataType for f in found.fields}
    declared_cols = {f.name: f.dataType for f in declared.fields}
    missing = [c for c in declared_cols if c not in found_cols]
    extra = [c for c in found_cols if c not in declared_cols]
    changed = [
        f"{c}: {_strip_nullability(found_cols[c])} != {_strip_nullability(declared_cols[c])}"
        for c in declared_cols
        if c in found_cols and _strip_nullability(found_cols[c]) != _strip_nullability(declared_cols[c])
    ]
    if missing or extra or changed:
        raise SchemaMismatch(f"{where}: missing={missing} extra={extra} changed={changed}")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Read one declared table below ``root`` with its declared schema."""
    declared = S.SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Inventory:
    """The five inventory tables as DataFrames.  Changes return a new Inventory."""

    photo: DataFrame
    disk: DataFrame
    ram: DataFrame
    photo_on_disk: DataFrame
    ram_on_disk: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Inventory":
        current = {n: self.table(n) for n in S.INVENTORY_TABLES}
        current.update(tables)
        return Inventory(**current)

    def items(self):
        return [(n, self.table(n)) for n in S.INVENTORY_TABLES]


def read_inventory(spark: SparkSession, root: str, strict: bool = True) -> Inventory:
    return Inventory(**{n: read_table(spark, root, n, strict) for n in S.INVENTORY_TABLES})


def read_change_log(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    return read_table(spark, root, S.CHANGE_REQUESTS, strict)


def read_lookups(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    return read_table(spark, root, S.LOOKUPS, strict)


def write_inventory(inv: Inventory, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the five tables as ``<out_dir>/<name>``; returns the paths."""
    paths = {}
    for name, df in inv.items():
        path = os.path.join(out_dir, name)
        df.write.mode(mode).parquet(path)
        paths[name] = path
    return paths


def read_written_inventory(spark: SparkSession, out_dir: str) -> Inventory:
    return Inventory(**{
        n: spark.read.schema(S.SCHEMAS[n]).parquet(os.path.join(out_dir, n))
        for n in S.INVENTORY_TABLES
    })
