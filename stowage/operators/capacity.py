"""Find the placements that a disk has no room for, without replaying its whole history in one task.

Whether a copy fits depends on the free space, and so on all earlier placements
of that disk.  But the free space is always known within bounds: it is lowest if
every open placement succeeded, and highest if none did.  A copy no larger than
the lower bound fits, and one larger than the upper bound doesn't.  Both bounds are
running totals, which are computed in parallel however many calls a disk has.

What stays open lies in stretches where the disk is nearly full.  Only these few
calls are applied one after another, at most ``OPEN_CALLS`` of a disk at a time;
the calls between them enter as sums.  Each round makes the bounds tighter, until
no call is open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.scan import running
from stowage.session import materialize

OPEN_CALLS = 50_000
UNDECIDED = "event = 'place' and fits is null"


def _decisions(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``seq``, ``photo_id`` and whether it fits, for the open placements of each stay in order.

    ``room`` is the free space before a call as far as it doesn't depend on open calls.
    """
    for _, calls in groupby(rows, itemgetter(0, 1)):
        used, placed = 0, {}
        for _, _, seq, event, photo, size, linked, maybe, fits, room in calls:
            there = linked or maybe and placed.get(photo, False)
            if event == "place":
                fits = size <= room - used if fits is None else fits
                yield seq, photo, fits
                if fits and not there:
                    used += size
                placed[photo] = there or fits
            else:
                used -= size if there else 0
                placed[photo] = False


def _apply_open_calls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decisions = _decisions(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    while some := list(islice(decisions, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["seq", "photo_id", "found"])


def _with_links(events: DataFrame, bucket_width: int, crowded: Column | None) -> DataFrame:
    """Add ``linked`` (the photo is on the disk just before the event) and ``maybe`` (so it hangs on an open placement)."""
    settles = F.expr("event in ('held', 'remove') or event = 'place' and fits")
    seen = running(events, {
        "last": ("max", F.when(settles, F.struct("seq", (F.col("event") != "remove").alias("linked")))),
        "open": ("max", F.when(F.expr(UNDECIDED), F.col("seq"))),
    }, ["photo_id", "disk_id"], "seq", bucket_width, crowded)
    linked = F.coalesce(F.col("last.linked") & (F.col("last.seq") > F.col("since")), F.lit(False))
    maybe = F.coalesce(F.col("open") > F.greatest("since", "last.seq"), F.lit(False))
    return seen.withColumns({"linked": linked, "maybe": ~linked & maybe}).drop("last", "open")


# The least and the most that an event adds to the free space.
LEAST = "if(event = 'place', if(linked or fits <=> false, 0, -size), if(linked, size, 0))"
MOST = "if(event = 'place', if(not linked and not maybe and fits <=> true, -size, 0), if(linked or maybe, size, 0))"


def refused_placements(events: DataFrame, bucket_width: int, open_calls: int = OPEN_CALLS,
                       crowded: Column | None = None) -> DataFrame:
    """``seq`` of every placement in ``events`` for which its disk has no room.

    Each event has ``disk_id``, ``d_epoch`` (the disk's stay), ``seq``,
    ``photo_id``, ``size`` and ``event``: ``held`` (placed from the start),
    ``place``, ``remove`` or ``refund`` (the photo is deleted).  The copy of a
    photo counts only if it was placed after ``since``, and ``f0`` is the disk's
    space at the start of the stay.  Placements of a photo that is on the disk
    already may be among them.  ``crowded`` tells the photos with many events, if known.
    """
    stay = ["disk_id", "d_epoch"]
    events = materialize(events.withColumn("fits", F.lit(None).cast("boolean")), "capacity")
    while True:
        calls = events.where("event != 'held'").groupBy(*stay).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.expr(UNDECIDED)).alias("undecided"))
        longest = calls.where("undecided > 0").agg(F.max("n")).first()[0]
        if longest is None:
            return events.where("event = 'place' and not fits").select("seq")
        if longest <= open_calls:  # short histories need no bounds
            judged = _with_links(events, bucket_width, crowded).where("event != 'held'").withColumn("sure", F.lit(0))
        else:
            events = _with_fits(events, _within_bounds(events, stay, bucket_width, crowded))
            judged = _with_links(events, bucket_width, crowded).where("event != 'held'").withColumn("open", F.expr(f"{LEAST} != {MOST}"))
            judged = running(judged, {"sure": ("sum", F.when(~F.col("open"), F.expr(LEAST))),
                                      "nth": ("sum", F.col("open").cast("int"))}, stay, "seq", bucket_width)
            judged = judged.where(F.col("open") & (F.col("nth") < open_calls))
        found = (judged.select(*stay, "seq", "event", "photo_id", "size", "linked", "maybe", "fits",
                               (F.col("f0") + F.col("sure")).alias("room"))
                 .repartition(*stay).sortWithinPartitions(*stay, "seq")
                 .mapInArrow(_apply_open_calls, "seq long, photo_id long, found boolean"))
        events = _with_fits(events, found)


def _within_bounds(events: DataFrame, stay: list[str], bucket_width: int, crowded: Column | None) -> DataFrame:
    """Whether undecided placements fit, where the bounds of the free space tell."""
    bounded = running(_with_links(events, bucket_width, crowded).where("event != 'held'"),
                      {"low": ("sum", F.expr(LEAST)), "high": ("sum", F.expr(MOST))}, stay, "seq", bucket_width)
    lowest, highest = F.greatest(F.col("f0") + F.col("low"), F.lit(0)), F.col("f0") + F.col("high")
    fits = F.when(F.col("linked") | (F.col("size") <= lowest), True).when(F.col("size") > highest, False)
    return bounded.where(UNDECIDED).select("seq", "photo_id", fits.alias("found"))


def _with_fits(events: DataFrame, found: DataFrame) -> DataFrame:
    return materialize(events.join(found, ["seq", "photo_id"], "left").withColumn(
        "fits", F.coalesce("fits", "found")).drop("found"), "capacity")
