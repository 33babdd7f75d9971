"""The inventory as catalog tables, and versioned saves of the five tables.

A store is a catalog database whose managed tables live below a folder the
caller names.  Tables keep their declared schemas; the integrity rules stay
in ``stowage.schema`` and are checked by ``operators.integrity``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import schema as S
from stowage.sources import fs
from stowage.sources.tables import Inventory, read_table

# Links are dropped before the entities they reference.
DROP_ORDER = (S.PHOTO_ON_DISK, S.RAM_ON_DISK, S.PHOTO, S.DISK, S.RAM)


def _q(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the five tables without rows; fails, changing nothing, if one of them exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    existing = [n for n in S.INVENTORY_TABLES if spark.catalog.tableExists(f"{database}.{n}")]
    if existing:
        raise ValueError(f"tables exist already in {database}: {', '.join(existing)}")
    for name in S.INVENTORY_TABLES:
        spark.catalog.createTable(f"{database}.{name}", source="parquet", schema=S.SCHEMAS[name])


def describe_import(spark: SparkSession, database: str, inv: Inventory) -> DataFrame:
    """Append ``inv`` to the created tables; one row per column with row counts before and after."""
    rows = []
    for name, df in inv.items():
        table = f"{database}.{name}"
        created = spark.table(table).count()
        df.select(*S.SCHEMAS[name].names).write.insertInto(table)
        imported = spark.table(table).count()
        rows += [(name, f.name, i, f.dataType.simpleString(), created, imported)
                 for i, f in enumerate(spark.table(table).schema, 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "n_created bigint, n_imported bigint")


def import_tables(spark: SparkSession, src: str, database: str, location: str) -> None:
    """Copy the five exported tables, as they are, into managed tables of ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in S.INVENTORY_TABLES:
        read_table(spark, src, name).write.mode("overwrite").saveAsTable(f"{database}.{name}")
    # A view over the placements, so that dropping the tables has a dependent object to remove.
    spark.sql(f"CREATE OR REPLACE VIEW {_q(database, 'placed_photos')} AS "
              f"SELECT l.photo_id, l.disk_id, p.disk_size_needed FROM {_q(database, S.PHOTO_ON_DISK)} l "
              f"JOIN {_q(database, S.PHOTO)} p ON p.photo_id = l.photo_id")


def clear_tables(spark: SparkSession, database: str) -> DataFrame:
    """Empty the five tables, keeping them and their schemas; (table_name, n_removed, n_rows)."""
    rows = []
    for name in S.INVENTORY_TABLES:
        before = spark.table(f"{database}.{name}").count()
        spark.sql(f"TRUNCATE TABLE {_q(database, name)}")
        after = spark.table(f"{database}.{name}").count()
        rows.append((name, before, after))
    return spark.createDataFrame(rows, "table_name string, n_removed bigint, n_rows bigint")


def drop_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the five tables and the views in their database; (table_name, existed)."""
    existed = {n: spark.catalog.tableExists(f"{database}.{n}") for n in S.INVENTORY_TABLES}
    if spark.catalog.databaseExists(database):
        for t in spark.catalog.listTables(database):
            if t.tableType == "VIEW" and not t.isTemporary:
                spark.sql(f"DROP VIEW IF EXISTS {_q(database, t.name)}")
    for name in DROP_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {_q(database, name)}")
    return spark.createDataFrame([(n, existed[n]) for n in S.INVENTORY_TABLES], "table_name string, existed boolean")


# ---------------------------------------------------------------------------
# versioned saves

_DONE = "_VERSION_COMPLETE"


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[2:]) for n in fs.list_names(spark, root) if n.startswith("v="))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None before the first save."""
    done = [v for v in _versions(spark, root) if fs.exists(spark, os.path.join(root, f"v={v}", _DONE))]
    return os.path.join(root, f"v={done[-1]}") if done else None


def save_version(spark: SparkSession, inv: Inventory, root: str) -> str:
    """Write all five tables as a new version, then publish it.

    A version is published by its completion marker, written (atomically, by
    rename) only after every table of the version is written; readers take
    the newest published version, so they see the old or the new one, never
    a mix.  A version folder without the marker is an unfinished save: the
    next call writes into it again and completes it.
    """
    versions = _versions(spark, root)
    unfinished = [v for v in versions if not fs.exists(spark, os.path.join(root, f"v={v}", _DONE))]
    version = unfinished[-1] if unfinished else (versions[-1] + 1 if versions else 1)
    folder = os.path.join(root, f"v={version}")
    for name, df in inv.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, name))
    fs.publish_text(spark, os.path.join(folder, _DONE), f"v={version}")
    return folder


def read_version(spark: SparkSession, folder: str) -> Inventory:
    return Inventory(**{n: spark.read.parquet(os.path.join(folder, n)) for n in S.INVENTORY_TABLES})


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    inv = read_version(spark, folder)
    out = None
    for name, df in inv.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("table_name"),
                                                                               "n_rows")
        out = part if out is None else out.unionByName(part)
    return out
