"""Running totals along a sort order that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.common import saved


def range_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df``, stored in ranges of ``order``; ``part`` numbers the ranges from the lowest."""
    return saved(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).sortWithinPartitions(*order))


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """``df`` with ``out``, the sum of the long ``value`` over all rows earlier in ``order``.

    Rows that are equal in ``order`` are taken in any order.  Each range is
    added up by itself; only the totals of the ranges meet in one window.
    """
    ranged = range_sorted(df, order)
    earlier = (Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum(value).alias("_total")).select(
        "part", F.coalesce(F.sum("_total").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum(value).over(Window.partitionBy("part").orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    return ranged.withColumn("_within", within).join(parts, "part").select(
        *df.columns, (F.col("_offset") + F.col("_within")).alias(out))
