"""Connected components of a link table, on Spark and inside one task.

``components`` alternates two star operations.  The large star joins every
node's larger neighbours to its smallest neighbour, the small star does the
same for the smaller ones; the links shrink to one star per component, centred
on its smallest id.  No neighbourhood is gathered: a hub's links stay separate
rows, joined to the hub's minimum, so a skewed join can be split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two columns of ids, in any direction and repeated at will.
    Self-links and links with a null id are ignored; nodes without links to
    others are not returned.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, mark = _settled(edges)
    while True:
        edges, new_mark = _settled(_small_star(_large_star(edges)))
        if new_mark == mark:
            break
        mark = new_mark
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = saved(edges)
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return edges, tuple(edges.agg(F.count("*"), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select(
        "u", F.least("u", "least").alias("least"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v > least").select(
        F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", F.col("least").alias("v"))).distinct()


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by index pairs, the smallest index of each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, hop := new[new]):
            new = hop
        if np.array_equal(new, root):
            return root
        root = new
