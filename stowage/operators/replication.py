"""Choose disks for second copies, so that no photo is lost with one disk.

Photos and disks are matched in rounds.  Each photo that lacks copies offers them
to disks with room for one, drawn by a hash of its id; each disk accepts offers as
long as they fit together.  The first offer that a disk looks at always fits, so
every round places something.  Room only shrinks, so a photo that finds no disk with
room in one round would find none later either, and its copies stay without a disk.

A photo that still lacks a copy is on one disk at most.  That makes the disks open to
it a range of the disks sorted by room, less at most one, and a draw is arithmetic
on positions, not a search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.fitting import fitting_counts
from stowage.operators.scan import order_bucket, prefix_sum, running
from stowage.session import checkpoint_root, materialize
from stowage.sources.tables import Inventory

BUCKET_WIDTH = 1 << 16
# Offers to one disk are taken in 1024 groups, so a disk that gets most offers is split.
OFFER_ORDERS = 1 << 26
DRAWS = 4


def _by_room(disks: DataFrame) -> DataFrame:
    """``disks`` with ``position``, from 1, by room and id."""
    groups = disks.groupBy("room").agg(F.count(F.lit(1)).alias("n"))
    offsets = prefix_sum(groups, "n", "before", ["room"], order_bucket(F.col("room"), BUCKET_WIDTH), inclusive=False)
    inside = prefix_sum(disks.withColumn("_one", F.lit(1)), "_one", "nth", ["disk_id"],
                        order_bucket(F.col("disk_id"), BUCKET_WIDTH), ["room"])
    return inside.join(offsets.drop("n"), "room").select("disk_id", "room", (F.col("before") + F.col("nth")).alias("position"))


def _offers(waiting: DataFrame, disks: DataFrame, n_disks: int, turn: int) -> DataFrame:
    """Up to ``lacks`` different disks with room for each waiting photo, as ``positions``."""
    # Positions above `low` belong to disks with enough room.
    low = fitting_counts(disks.select(F.col("room").alias("disk_size_needed")),
                         waiting.select((F.col("size") - 1).alias("capacity"))).select(
        (F.col("capacity") + 1).alias("size"), F.col("n_fitting").alias("low"))
    on = disks.select(F.col("disk_id").alias("on_disk"), F.col("position").alias("taken"))
    placed = waiting.join(low, "size").join(on, "on_disk", "left")
    taken = F.when(F.col("taken") > F.col("low"), F.col("taken"))
    choices = F.lit(n_disks) - F.col("low") - F.when(taken.isNotNull(), 1).otherwise(0)
    draw = lambda salt, n: F.pmod(F.xxhash64("photo_id", F.lit(turn), F.lit(salt)), n)
    # The highest of several draws: roomier disks get more offers.
    first = F.greatest(*(draw(salt, F.col("choices")) for salt in range(2, 2 + DRAWS)))
    second = F.pmod(first + 1 + draw(1, F.greatest(F.col("choices") - 1, F.lit(1))), F.col("choices"))
    drawn = F.when(F.col("choices") < 1, F.array().cast("array<bigint>")).when(
        (F.col("lacks") == 2) & (F.col("choices") > 1), F.array(first, second)).otherwise(F.array(first))
    skip = lambda p: p + F.when(p >= F.col("taken"), 1).otherwise(0)
    return (placed.withColumn("taken", taken).withColumn("choices", choices)
            .withColumn("positions", F.transform(drawn, lambda i: skip(F.col("low") + 1 + i)))
            .select(*waiting.columns, "positions"))


def plan_second_copies(inv: Inventory) -> DataFrame:
    """(photo_id, copy_no, disk_id) for every copy that a photo of the clean ``inv`` lacks to have two.

    The new copies given to a disk fit its free space together, and a photo's
    copies are on different disks.  ``disk_id`` is null if no other disk has room
    left for the photo after the whole plan; of two copies, number 2 is the one
    without a disk.
    """
    checkpoint_root(inv.photo.sparkSession)
    held = inv.photo_on_disk.groupBy("photo_id").agg(F.count(F.lit(1)).alias("n"), F.min("disk_id").alias("on_disk"))
    waiting = (inv.photo.select("photo_id", F.col("disk_size_needed").cast("bigint").alias("size"))
               .join(held, "photo_id", "left").withColumn("lacks", 2 - F.coalesce("n", F.lit(0))).where("lacks > 0")
               .select("photo_id", "size", "lacks", "on_disk")).transform(materialize)
    lacking = waiting.select("photo_id", "lacks")
    disks = inv.disk.select("disk_id", F.col("free_space").cast("bigint").alias("room"))
    n_disks = disks.count()
    given, turn = [], 0
    while not waiting.isEmpty():
        disks = _by_room(disks).transform(materialize)
        offering = _offers(waiting, disks, n_disks, turn).where(F.size("positions") > 0).transform(materialize)
        offers = offering.select("photo_id", "size", F.explode("positions").alias("position")).join(disks, "position")
        offers = running(offers.withColumn("nth", F.pmod(F.xxhash64("photo_id", F.lit(turn)), F.lit(OFFER_ORDERS))),
                         {"before": ("sum", F.col("size"))}, ["disk_id"], "nth", BUCKET_WIDTH)
        accepted = offers.where("before + size <= room").select("photo_id", "disk_id", "size").transform(materialize)
        given.append(accepted.select("photo_id", "disk_id"))
        used = accepted.groupBy("disk_id").agg(F.sum("size").alias("used"))
        disks = disks.join(used, "disk_id", "left").select("disk_id", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"))
        got = accepted.groupBy("photo_id").agg(F.count(F.lit(1)).alias("got"), F.min("disk_id").alias("new_disk"))
        waiting = (offering.drop("positions").join(got, "photo_id", "left")
                   .select("photo_id", "size", (F.col("lacks") - F.coalesce("got", F.lit(0))).alias("lacks"),
                           F.coalesce("new_disk", "on_disk").alias("on_disk"))
                   .where("lacks > 0").transform(materialize))
        turn += 1
    found = lacking.select("photo_id", F.lit(None).cast("bigint").alias("disk_id")).limit(0)
    for part in given:
        found = found.unionByName(part)
    # At most two disks a photo.
    found = found.groupBy("photo_id").agg(F.sort_array(F.collect_list("disk_id")).alias("disks"))
    first = 3 - F.col("lacks")
    return (lacking.join(found, "photo_id", "left")
            .select("photo_id", F.explode(F.sequence(first, F.lit(2).cast("bigint"))).alias("copy_no"), first.alias("first"), "disks")
            .select("photo_id", F.col("copy_no").cast("int"),
                    F.get("disks", (F.col("copy_no") - F.col("first")).cast("int")).alias("disk_id")))
