"""Integrity rules the source database declared, checked over whole tables.

Spark does not enforce NOT NULL, CHECK, keys or references on Parquet, so each
rule is an operator that returns the offending values.  Every check is one
aggregate or one anti/semi join per rule; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage import schema as S
from stowage.functions.checks import check_fails, row_breaks_checks, row_has_null
from stowage.sources.tables import Inventory


def _stack(df: DataFrame, id_cols: list[str], pairs: list[tuple[str, F.Column]],
           name_col: str, value_col: str) -> DataFrame:
    """Turn one wide row per group into (name, value) rows."""
    arr = F.array(*[F.struct(F.lit(n).alias("n"), v.alias("v")) for n, v in pairs])
    return df.select(*id_cols, F.explode(arr).alias("_kv")).select(
        *id_cols, F.col("_kv.n").alias(name_col), F.col("_kv.v").alias(value_col))


def check_not_null(inv: Inventory) -> DataFrame:
    """(table_name, column_name, n_null) for all fifteen columns of the five tables."""
    out = None
    for name, df in inv.items():
        cols = S.TABLES[name].columns
        wide = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).cast("bigint").alias(c) for c in cols])
        part = _stack(wide.withColumn("table_name", F.lit(name)), ["table_name"],
                      [(c, F.col(c)) for c in cols], "column_name", "n_null")
        out = part if out is None else out.unionByName(part)
    return out


def distinct_calls(log: DataFrame) -> DataFrame:
    """One row per seq: repeated deliveries of a call are identical copies."""
    return log.dropDuplicates(["seq"])


def check_predicate(inv: Inventory, log: DataFrame) -> DataFrame:
    """(source, row_key, column_name, value) for every value breaking a range check."""
    parts = []
    for name in S.ENTITY_TABLES:
        decl = S.TABLES[name]
        df = inv.table(name)
        pairs = [(ch.column, F.when(check_fails(ch, F.col(ch.column)), F.col(ch.column).cast("bigint")))
                 for ch in decl.checks]
        parts.append(_stack(df.select(F.lit(name).alias("source"),
                                      F.col(decl.key[0]).cast("bigint").alias("row_key"),
                                      *[F.col(ch.column) for ch in decl.checks]),
                            ["source", "row_key"], pairs, "column_name", "value"))
    calls = distinct_calls(log)
    pairs = []
    for arg in ("photo", "disk", "ram"):
        for ch in S.TABLES[arg].checks:
            path = f"{arg}.{ch.column}"
            pairs.append((path, F.when(check_fails(ch, F.col(path)), F.col(path).cast("bigint"))))
    for arg in ("disk_id", "ram_id"):
        ch = S.Check(arg, True)
        pairs.append((arg, F.when(check_fails(ch, F.col(arg)), F.col(arg).cast("bigint"))))
    parts.append(_stack(calls.select(F.lit(S.CHANGE_REQUESTS).alias("source"),
                                     F.col("seq").alias("row_key"), "photo", "disk", "ram",
                                     "disk_id", "ram_id"),
                        ["source", "row_key"], pairs, "column_name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def _key_counts(name: str, df: DataFrame) -> DataFrame:
    decl = S.TABLES[name]
    keys = list(decl.key)
    counted = (df.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")))
    if decl.is_link:
        return counted.select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("id"),
                              F.col("disk_id"), F.col("n_rows"))
    return counted.select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("id"),
                          F.lit(None).cast("bigint").alias("disk_id"), F.col("n_rows"))


def check_unique(inv: Inventory) -> DataFrame:
    """(table_name, id, disk_id, n_rows) for keys and link pairs held by several rows."""
    out = None
    for name, df in inv.items():
        part = _key_counts(name, df).where("n_rows > 1")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("n_rows", F.col("n_rows").cast("bigint"))


def check_foreign_key(inv: Inventory) -> DataFrame:
    """(table_name, column_name, id, n_rows) for non-null link ids naming no entity row."""
    out = None
    for name in S.LINK_TABLES:
        for fk in S.TABLES[name].foreign_keys:
            parent = inv.table(fk.parent).select(F.col(fk.parent_key).alias(fk.column))
            part = (inv.table(name).where(F.col(fk.column).isNotNull())
                    .join(parent, fk.column, "left_anti")
                    .groupBy(fk.column).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                    .select(F.lit(name).alias("table_name"), F.lit(fk.column).alias("column_name"),
                            F.col(fk.column).alias("id"), "n_rows"))
            out = part if out is None else out.unionByName(part)
    return out


def _dangling_flag(inv: Inventory, name: str, entities: Inventory) -> DataFrame:
    """The link table with ``_dangling``: some non-null id names no row of ``entities``."""
    df = inv.table(name)
    flags = []
    for i, fk in enumerate(S.TABLES[name].foreign_keys):
        parent = entities.table(fk.parent).select(F.col(fk.parent_key).alias(fk.column)).distinct() \
            .withColumn(f"_hit{i}", F.lit(True))
        df = df.join(parent, fk.column, "left")
        flags.append(F.col(fk.column).isNotNull() & F.col(f"_hit{i}").isNull())
    return df.withColumn("_dangling", flags[0] | flags[1])


def integrity_report(inv: Inventory, entities: Inventory | None = None) -> DataFrame:
    """(table_name, rule, n_rows): offending rows per table for each of the four rules.

    If ``inv`` holds only some rows, ``entities`` are the whole tables that its links refer to.
    """
    parts = []
    for name, df in inv.items():
        decl = S.TABLES[name]
        keys = list(decl.key)
        not_null = row_has_null(decl.columns)
        check = row_breaks_checks(decl) if decl.checks else F.lit(False)
        keyed = df.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
        dup_rows = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                    .where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
                    .select(F.lit("unique").alias("rule"), "n_rows"))
        basic = df.agg(F.count(F.when(not_null, 1)).alias("not_null"),
                       F.count(F.when(check, 1)).alias("check"))
        basic = _stack(basic, [], [("not_null", F.col("not_null")), ("check", F.col("check"))],
                       "rule", "n_rows")
        if decl.is_link:
            fk = _dangling_flag(inv, name, entities or inv).agg(F.count(F.when(F.col("_dangling"), 1)).alias("n_rows"))
        else:
            fk = df.sparkSession.range(1).select(F.lit(0).alias("n_rows"))
        fk = fk.select(F.lit("foreign_key").alias("rule"), "n_rows")
        parts.append(basic.unionByName(dup_rows).unionByName(fk)
                     .select(F.lit(name).alias("table_name"), "rule", F.col("n_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_links_listing(placements: DataFrame, attachments: DataFrame) -> DataFrame:
    """Both clean link tables as (link, entity_id, disk_id) rows."""
    return (placements.select(F.lit(S.PHOTO_ON_DISK).alias("link"), F.col("photo_id").alias("entity_id"),
                              "disk_id")
            .unionByName(attachments.select(F.lit(S.RAM_ON_DISK).alias("link"),
                                            F.col("ram_id").alias("entity_id"), "disk_id")))


def deleted_ids(log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct non-null ids named by delete calls: (photos, disks, rams)."""
    calls = log.select("call", "photo", "disk_id", "ram_id")
    photos = (calls.where(F.col("call") == S.DELETE_PHOTO)
              .select(F.col("photo.photo_id").alias("photo_id")).where("photo_id IS NOT NULL").distinct())
    disks = (calls.where(F.col("call") == S.DELETE_DISK).select("disk_id")
             .where("disk_id IS NOT NULL").distinct())
    rams = (calls.where(F.col("call") == S.DELETE_RAM).select("ram_id")
            .where("ram_id IS NOT NULL").distinct())
    return photos, disks, rams


def cascade_delete(photo_on_disk: DataFrame, ram_on_disk: DataFrame, log: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the link rows of every deleted photo, disk and module.

    Returns (kept photo_on_disk, kept ram_on_disk, removed listing with counts).
    """
    photos, disks, rams = deleted_ids(log)
    d = disks.withColumn("_dd", F.lit(True))

    def mark(links: DataFrame, ent_col: str, ents: DataFrame) -> DataFrame:
        e = ents.withColumn("_de", F.lit(True))
        return (links.join(e, ent_col, "left").join(d, "disk_id", "left")
                .withColumn("_removed", F.coalesce("_de", F.lit(False)) | F.coalesce("_dd", F.lit(False)))
                .drop("_de", "_dd"))

    pod = mark(photo_on_disk, "photo_id", photos)
    rod = mark(ram_on_disk, "ram_id", rams)
    removed = (
        pod.where("_removed").select(F.lit(S.PHOTO_ON_DISK).alias("link"),
                                     F.col("photo_id").alias("entity_id"), "disk_id")
        .unionByName(rod.where("_removed").select(F.lit(S.RAM_ON_DISK).alias("link"),
                                                  F.col("ram_id").alias("entity_id"), "disk_id"))
        .groupBy("link", "entity_id", "disk_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_removed"))
    )
    return (pod.where(~F.col("_removed")).select("photo_id", "disk_id"),
            rod.where(~F.col("_removed")).select("ram_id", "disk_id"), removed)


class CascadeUpdateError(ValueError):
    """The renumbering would break the disk key or its checks; nothing was changed."""


def odd_disk_renumbering(disk: DataFrame, offset: int = 1_000_000_000_000_000) -> DataFrame:
    """Old-to-new map: odd disk ids move up by ``offset``, even ones keep their id."""
    return disk.select(F.col("disk_id").alias("old_id"),
                       F.when(F.col("disk_id") % 2 != 0, F.col("disk_id") + F.lit(offset))
                       .otherwise(F.col("disk_id")).alias("new_id"))


def cascade_update(inv: Inventory, mapping: DataFrame) -> tuple[Inventory, DataFrame]:
    """Apply an (old_id, new_id) disk map to ``disk`` and both link tables at once.

    Fails with ``CascadeUpdateError`` before anything is written if a new id is
    null or not positive, or if the renumbered disk table repeats a key.
    Returns the new inventory and the changed link pairs with their counts.
    """
    changed = mapping.where(~F.col("old_id").eqNullSafe(F.col("new_id"))).cache()
    new_disk = (inv.disk.join(changed.withColumnRenamed("old_id", "disk_id"), "disk_id", "left")
                .withColumn("disk_id", F.coalesce("new_id", "disk_id")).select(*S.TABLES[S.DISK].columns))
    bad_ids = changed.where(F.col("new_id").isNull() | (F.col("new_id") <= 0))
    repeated = new_disk.groupBy("disk_id").count().where("count > 1")
    if not bad_ids.isEmpty() or not repeated.isEmpty():
        changed.unpersist()
        raise CascadeUpdateError("renumbering breaks the disk key or its checks")

    def carry(links: DataFrame, ent_col: str, link: str) -> tuple[DataFrame, DataFrame]:
        joined = links.join(changed.withColumnRenamed("old_id", "disk_id"), "disk_id", "left")
        listing = (joined.where(F.col("new_id").isNotNull())
                   .groupBy(F.lit(link).alias("link"), F.col(ent_col).alias("entity_id"),
                            F.col("disk_id").alias("old_disk_id"), F.col("new_id").alias("new_disk_id"))
                   .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
        return joined.select(ent_col, F.coalesce("new_id", "disk_id").alias("disk_id")), listing

    pod, l1 = carry(inv.photo_on_disk, "photo_id", S.PHOTO_ON_DISK)
    rod, l2 = carry(inv.ram_on_disk, "ram_id", S.RAM_ON_DISK)
    return inv.replace(disk=new_disk, photo_on_disk=pod, ram_on_disk=rod), l1.unionByName(l2)
