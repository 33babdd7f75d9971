"""Settle calls that insert two rows or none, in logarithmic rounds along chains of clashes.

A call that adds a disk and a photo together succeeds iff both keys are free just
before it.  It then takes both, so whether a later call on either key succeeds
depends on it, and so on: calls form chains, each link of which clashes with the
one before.

Each call reads two signals, "the photo's key is still free" and "the disk's key
is still free", and passes both on to the next call on that key.  As soon as one
of them is known, the call's outcome is the other signal, and what it passes on is
a constant, that signal, or its opposite.  A signal that comes from such a call can
therefore be replaced by the one that call itself reads.  Repeating this doubles
the distance that a signal reaches back in every round: a chain of a thousand
clashing calls is settled in about ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.scan import asof_join
from stowage.session import materialize

SIDES = ("photo", "disk")


def _signals(events: DataFrame, side: str, bucket_width: int, crowded: Column | None) -> DataFrame:
    """For each pair call, whether its key was free before it, or the pair call on which that depends.

    An add leaves its key taken and a delete leaves it free, whatever was
    there before, so only pair calls since the last of them matter.
    """
    pairs = events.where("op = 'pair'").select("key", "seq")
    setters = events.where("op != 'pair'").select("key", "seq", (F.col("op") == "add").alias("taken"), F.col("seq").alias("at"))
    looked = asof_join(pairs, setters, ["key"], ["taken", "at"], "set_", bucket_width=bucket_width, crowded=crowded)
    looked = asof_join(looked, pairs.withColumn("at", F.col("seq")), ["key"], ["at"], "pair_", bucket_width=bucket_width,
                       crowded=crowded)
    taken = F.coalesce("set_taken", F.lit(False))
    depends = ~taken & F.col("pair_at").isNotNull() & (F.col("set_at").isNull() | (F.col("pair_at") > F.col("set_at")))
    return looked.select("seq", _signal(F.when(~depends, ~taken), F.when(depends, F.col("pair_at")), F.lit(side),
                                        F.lit(False)).alias(side))


def _signal(free: Column, source: Column, side: Column, flip: Column) -> Column:
    """A signal: ``free`` if known, else what call ``source`` passes on for ``side``, reversed if ``flip``."""
    return F.struct(free.alias("free"), source.alias("source"), side.alias("side"), flip.alias("flip"))


def _traced(signal: Column, photo: Column, disk: Column) -> Column:
    """``signal``, from a call that reads ``photo`` and ``disk``, one step further back where possible."""
    own = F.when(signal["side"] == "photo", photo).otherwise(disk)
    other = F.when(signal["side"] == "photo", disk).otherwise(photo)
    known = lambda value: _signal(value != signal["flip"], F.lit(None).cast("bigint"), signal["side"], F.lit(False))
    follow = lambda s, flip: F.when(s["free"].isNotNull(), known(s["free"] != flip)).otherwise(
        _signal(F.lit(None).cast("boolean"), s["source"], s["side"], s["flip"] != (signal["flip"] != flip)))
    # Free afterwards: free before, and not taken because the other key was free as well.
    return (F.when(~own["free"] | other["free"], known(F.lit(False)))
            .when(own["free"], follow(other, F.lit(True)))
            .when(~other["free"], follow(own, F.lit(False)))
            .otherwise(signal))


def settle_pair_inserts(photo_events: DataFrame, disk_events: DataFrame, bucket_width: int,
                        crowded: Column | None = None) -> DataFrame:
    """``seq`` and ``pair_ok`` for every pair call.

    Events have ``key``, ``seq`` and ``op``: ``add``, ``del`` or ``pair``.
    ``crowded`` tells the keys with many events, if known.
    """
    calls = _signals(photo_events, "photo", bucket_width, crowded).join(
        _signals(disk_events, "disk", bucket_width, crowded), "seq")
    calls = materialize(calls, "pair_inserts")
    both = F.col("photo.free") & F.col("disk.free")  # null while it is open
    while not calls.where(both.isNull()).isEmpty():
        sources = calls.select(F.col("seq").alias("at"), F.col("photo").alias("at_photo"), F.col("disk").alias("at_disk"))
        for side in SIDES:
            signal = F.col(side)
            traced = F.when(signal["free"].isNull(), _traced(signal, F.col("at_photo"), F.col("at_disk"))).otherwise(signal)
            calls = (calls.join(sources, signal["source"] == F.col("at"), "left")
                     .withColumn(side, traced).drop("at", "at_photo", "at_disk"))
        calls = materialize(calls, "pair_inserts")
    return calls.select("seq", both.alias("pair_ok"))
