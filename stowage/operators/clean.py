"""Clean views of the inventory.

Entity tables are used as stored.  A link row counts only when both ids are
non-null and name an entity row, and each pair counts once: repeated or
dangling links would otherwise double-count every sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.sources.tables import Inventory


def clean_placements(inv: Inventory) -> DataFrame:
    """Distinct (photo_id, disk_id) pairs whose photo and disk exist."""
    return (
        inv.photo_on_disk
        .where(F.col("photo_id").isNotNull() & F.col("disk_id").isNotNull())
        .join(inv.disk.select("disk_id"), "disk_id", "left_semi")
        .join(inv.photo.select("photo_id"), "photo_id", "left_semi")
        .select("photo_id", "disk_id")
        .distinct()
    )


def clean_attachments(inv: Inventory) -> DataFrame:
    """Distinct (ram_id, disk_id) pairs whose module and disk exist."""
    return (
        inv.ram_on_disk
        .where(F.col("ram_id").isNotNull() & F.col("disk_id").isNotNull())
        .join(inv.disk.select("disk_id"), "disk_id", "left_semi")
        .join(inv.ram.select("ram_id"), "ram_id", "left_semi")
        .select("ram_id", "disk_id")
        .distinct()
    )


def clean_inventory(inv: Inventory) -> Inventory:
    """The snapshot that changes start from: stored entities, clean links."""
    return inv.replace(photo_on_disk=clean_placements(inv), ram_on_disk=clean_attachments(inv))
