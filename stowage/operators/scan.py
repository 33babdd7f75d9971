"""Running totals and as-of lookups that stay parallel when one key is hot.

A plain ``sum().over(Window.partitionBy(key).orderBy(o))`` puts every row of a
key in one task; with a key that holds a third of all rows that task is the
whole job.  These helpers split each key's order into buckets, total each
bucket with a map-side combined aggregate, take the running total across the
(few) bucket totals, and finish with a window over ``(key, bucket)``, whose
size the bucket width bounds.

Where nearly every key has few rows, what passes between buckets is as large as
the rows themselves.  ``crowded_keys`` finds the few keys whose order is worth cutting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16
SLOTS = 1 << 16


def order_bucket(c: Column, width: int) -> Column:
    """Bucket of an integral order column: contiguous ranges of ``width`` values."""
    return F.floor(c.cast("double") / F.lit(float(width))).cast("bigint")


def crowded_keys(ids: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Callable[[str], Column]:
    """A condition on an id column that holds for every id with many rows in ``ids`` (one column).

    Ids are counted by hash slot, so a few others may fall under it as well.  A slot
    is crowded above ``bucket_width`` rows and 16 times the mean, so at most a
    sixteenth of the slots are.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(SLOTS))
    counts = dict(ids.groupBy(slot(ids.columns[0])).agg(F.count(F.lit(1))).collect())  # at most SLOTS rows
    least = max(bucket_width, 16 * sum(counts.values()) // SLOTS)
    slots = [s for s, n in counts.items() if n > least]
    return lambda name: slot(name).isin(slots) if slots else F.lit(False)


def prefix_sum(
    df: DataFrame,
    value: str,
    out: str,
    order: Sequence[str | Column],
    bucket: Column,
    keys: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example
    ``order_bucket`` of the first order column).  ``inclusive=False`` sums only
    the rows strictly before each row.  The rows are shuffled once, on
    (keys, bucket); bucket totals come from a map-side combined aggregate and
    become offsets in a small window over the buckets of each key.
    """
    keys = list(keys)
    part = keys + ["_bkt"]
    df = df.withColumn("_bkt", bucket)
    totals = df.groupBy(*part).agg(F.sum(value).alias("_btot"))
    across = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_btot").over(across), F.lit(0)).alias("_boff"))
    end = 0 if inclusive else -1
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return (
        df.withColumn("_run", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(offsets, part)
        .withColumn(out, F.col("_boff") + F.col("_run"))
        .drop("_bkt", "_boff", "_run")
    )


def _cut(bucket: Column, crowded: Column | None) -> Column:
    """``bucket`` for crowded keys; the rows of any other key stay in one bucket."""
    return bucket if crowded is None else F.when(crowded, bucket).otherwise(F.lit(0))


def running(
    df: DataFrame,
    values: dict[str, tuple[str, Column]],
    keys: Sequence[str],
    order: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    crowded: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the rows of the same ``keys`` strictly before each row in ``order``.

    ``values`` maps each new column to ``"sum"`` or ``"max"`` and what it takes;
    nulls are left out, and with nothing before a row a sum is 0 and a maximum
    null.  All of them share one shuffle, on (keys, bucket).  ``crowded`` is as
    in ``asof_join``.
    """
    keys = list(keys)
    part = keys + ["_bkt"]
    aggregate = {"sum": F.sum, "max": F.max}
    joined = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest}
    df = df.withColumn("_bkt", _cut(order_bucket(F.col(order), bucket_width), crowded)).withColumns(
        {f"_in_{out}": value for out, (_, value) in values.items()})
    cut = df if crowded is None else df.where(crowded)
    totals = cut.groupBy(*part).agg(*[aggregate[how](f"_in_{out}").alias(f"_all_{out}") for out, (how, _) in values.items()])
    earlier = (Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(*earlier)
    offsets = totals.select(*part, *[aggregate[how](f"_all_{out}").over(across).alias(f"_off_{out}")
                                     for out, (how, _) in values.items()])
    within = Window.partitionBy(*part).orderBy(order).rowsBetween(*earlier)
    local = df.withColumns({f"_run_{out}": aggregate[how](f"_in_{out}").over(within) for out, (how, _) in values.items()})
    return local.join(offsets, part, "inner" if crowded is None else "left").withColumns({
        out: joined[how](F.col(f"_off_{out}"), F.col(f"_run_{out}")) for out, (how, _) in values.items()}).drop(
        "_bkt", *[f"_{kind}_{out}" for out in values for kind in ("in", "off", "run")])


def asof_join(
    probes: DataFrame,
    setters: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    prefix: str,
    probe_order: str = "seq",
    setter_order: str = "seq",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    strict: bool = True,
    crowded: Column | None = None,
) -> DataFrame:
    """Attach to each probe the values of the last setter of its key before it.

    ``strict`` takes setters strictly earlier than the probe; otherwise a setter
    at the probe's own position counts.  Probes with no earlier setter get nulls.
    Setters must have distinct orders per key.  Probes and setters are merged in
    one frame bucketed by order, so a hot key is spread over its buckets: the
    rows are shuffled once, on (keys, bucket).  What a bucket inherits from
    earlier buckets comes from small aggregates (each bucket's last setter and
    the buckets that hold probes), ordered in one window per key.  With
    ``crowded``, a condition on the keys, only keys under it are cut into buckets,
    and only they need these aggregates.
    """
    keys = list(keys)
    part = keys + ["_bkt"]
    out_names = [prefix + v for v in values]
    val = F.struct(*[F.col(v).alias(o) for v, o in zip(values, out_names)])
    s = (setters.select(*keys, (F.col(setter_order).cast("bigint") * 2 + (1 if strict else 0)).alias("_ord"),
                        val.alias("_val"))
         .withColumn("_bkt", _cut(order_bucket(F.col("_ord"), bucket_width), crowded)))
    val_type = s.schema["_val"].dataType
    p = (probes.withColumn("_ord", F.col(probe_order).cast("bigint") * 2 + (0 if strict else 1))
         .withColumn("_bkt", _cut(order_bucket(F.col("_ord"), bucket_width), crowded)))
    # Carry: for each bucket holding probes, the last setter of the buckets before it.
    cut_s, cut_p = (s, p) if crowded is None else (s.where(crowded), p.where(crowded))
    summaries = cut_s.groupBy(*part).agg(F.max_by("_val", "_ord").alias("_blast"), F.lit(1).alias("_kind"))
    probe_buckets = cut_p.select(*part).distinct().select(*part, F.lit(None).cast(val_type).alias("_blast"),
                                                      F.lit(0).alias("_kind"))
    upto = Window.partitionBy(*keys).orderBy("_bkt", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carry = (probe_buckets.unionByName(summaries)
             .withColumn("_carry", F.last("_blast", ignorenulls=True).over(upto))
             .where("_kind = 0 and _carry is not null").select(*part, "_carry"))
    within = Window.partitionBy(*part).orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    local = (p.withColumn("_val", F.lit(None).cast(val_type)).withColumn("_probe", F.lit(True))
             .unionByName(s.withColumn("_probe", F.lit(False)), allowMissingColumns=True)
             .withColumn("_local", F.last("_val", ignorenulls=True).over(within))
             .where(F.col("_probe")))
    best = F.coalesce(F.col("_local"), F.col("_carry"))
    out = local.join(carry, part, "left")
    return out.select(*[F.col(c) for c in probes.columns], *[best[o].alias(o) for o in out_names])
