"""Key lookups answered as joins: a batch of ids in, one row per request out.

A lookup of a missing key returns a row with ``found = false`` and null
attributes.  Hot keys (one id asked very often) sit on the probe side of a
left outer join, which adaptive execution splits when a partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage import schema as S

_KEY = {S.PHOTO: "photo_id", S.DISK: "disk_id", S.RAM: "ram_id"}


def lookup(requests: DataFrame, table: DataFrame, entity: str) -> DataFrame:
    """Answer ``requests`` (lookup_id, entity, key_id) for one entity against ``table``."""
    key = _KEY[entity]
    attrs = [c for c in S.TABLES[entity].columns if c != key]
    stored = table.select(F.col(key).alias("_k"), *attrs, F.lit(True).alias("_hit"))
    asked = requests.where(F.col("entity") == entity).select("lookup_id", "key_id")
    return (
        asked.join(stored, asked.key_id == stored._k, "left")
        .select("lookup_id", "key_id", F.coalesce("_hit", F.lit(False)).alias("found"), *attrs)
    )


def get_photos(lookups: DataFrame, photo: DataFrame) -> DataFrame:
    return lookup(lookups, photo, S.PHOTO)


def get_disks(lookups: DataFrame, disk: DataFrame) -> DataFrame:
    return lookup(lookups, disk, S.DISK)


def get_rams(lookups: DataFrame, ram: DataFrame) -> DataFrame:
    return lookup(lookups, ram, S.RAM)


def summary_text(entity: str) -> F.Column:
    """The stored row's non-key columns, in table order, as text joined by '|'."""
    key = _KEY[entity]
    return F.concat_ws("|", *[F.col(c).cast("string") for c in S.TABLES[entity].columns if c != key])


def lookup_any(lookups: DataFrame, photo: DataFrame, disk: DataFrame, ram: DataFrame) -> DataFrame:
    """Answer lookups of all three entities: (lookup_id, entity, key_id, found, summary)."""
    stored = None
    for entity, table in ((S.PHOTO, photo), (S.DISK, disk), (S.RAM, ram)):
        part = table.select(F.lit(entity).alias("_e"), F.col(_KEY[entity]).alias("_k"),
                            summary_text(entity).alias("summary"))
        stored = part if stored is None else stored.unionByName(part)
    asked = lookups.select("lookup_id", "entity", "key_id")
    return (
        asked.join(stored, (asked.entity == stored._e) & (asked.key_id == stored._k), "left")
        .select("lookup_id", "entity", "key_id", F.col("_k").isNotNull().alias("found"), "summary")
    )
