"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine ``c`` are ``sqrt(2 - 2 c)`` apart.  After a random
rotation the dimensions are cut into blocks, and the squared distance budget is
shared out in proportion to their dimensions.  Two vectors within the whole
budget are within the share of at least one block, so each block is
range-joined on its own and the union of what the joins find is checked exactly.

A range join lays a grid over a block's first coordinates.  A vector lives in
one cell and looks into every cell within reach.  Cells with many vectors are
cut into tiles, so no task gets a whole cell.  A pair counts in the first block
that finds it, so links are counted without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import saved
from stowage.llm.components import components, local_roots

BLOCKS = 4
GRID = 2
CELL = 3.0  # cell width, in reaches
TILE = 2048
SLACK = 1e-9


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of ``width`` dimensions."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _blocks(width: int, least: float) -> list[tuple[slice, float]]:
    """Each block's dimensions and its share of the squared distance budget."""
    n = min(BLOCKS, width)
    edges = [width * k // n for k in range(n + 1)]
    return [(slice(a, b), (2 - 2 * least) * (b - a) / width + SLACK) for a, b in zip(edges, edges[1:])]


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``unit`` (doubles as bytes) of the vectors that can link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.cumsum(lengths) - lengths
            units: list[bytes | None] = [None] * len(lengths)
            for width in set(lengths[lengths > 0].tolist()):
                rows = np.flatnonzero(lengths == width)
                x = values[starts[rows][:, None] + np.arange(width)]
                x = x / np.abs(x).max(axis=1, keepdims=True, initial=0, where=np.isfinite(x)).clip(1e-300)
                size = np.linalg.norm(x, axis=1)
                for k in np.flatnonzero(np.isfinite(size) & (size > 0)):
                    units[rows[k]] = (x[k] / size[k] + 0.0).tobytes()
            found = pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(units, pa.binary())], ["vec_id", "label", "unit"])
            yield found.filter(found["unit"].is_valid())

    rows = vectors.where("label is not null and vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(run, "vec_id long, label string, unit binary")


def _placed(distinct: DataFrame, least: float) -> DataFrame:
    """Each vector at home in one cell of every block, and visiting all cells within reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [np.frombuffer(x.as_py()) for x in batch["unit"]]
            rows, block, cell, home = [], [], [], []
            for width in {len(x) for x in units}:
                own = np.array([k for k, x in enumerate(units) if len(x) == width])
                turned = np.array([units[k] for k in own]) @ rotation(width)
                for b, (part, budget) in enumerate(_blocks(width, least)):
                    reach = budget ** 0.5 * (1 + SLACK)
                    x = turned[:, part][:, :GRID] / (CELL * reach)
                    low, high = np.floor(x - 1 / CELL).astype(int), np.floor(x + 1 / CELL).astype(int)
                    for step in np.ndindex(*(2,) * x.shape[1]):
                        visited = low + step
                        for k in np.flatnonzero((visited <= high).all(axis=1)):
                            rows.append(own[k])
                            block.append(b)
                            cell.append(f"{width}:" + ",".join(map(str, visited[k])))
                            home.append(bool((visited[k] == np.floor(x[k])).all()))
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(block, pa.int32()), pa.array(cell, pa.string()), pa.array(home, pa.bool_())],
                [*taken.schema.names, "block", "cell", "home"])

    return distinct.mapInArrow(
        run, "node long, label string, unit binary, copies long, block int, cell string, home boolean")


def _tiled(placed: DataFrame) -> DataFrame:
    """Cut every cell's residents and visitors into tiles; each visitor meets each resident in one pair of tiles."""
    cell = ["label", "block", "cell"]
    sizes = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / TILE).cast("int").alias("homes"), F.ceil(F.count("*") / TILE).cast("int").alias("visits"),
    ).where("homes > 0")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    joined = placed.join(sizes, cell)
    columns = [*cell, "node", "unit", "copies"]
    visitors = joined.select(*columns, own("visits").alias("visit_tile"), F.explode(every("homes")).alias("home_tile"),
                             F.lit(False).alias("resident"))
    residents = joined.where("home").select(*columns, F.explode(every("visits")).alias("visit_tile"),
                                            own("homes").alias("home_tile"), F.lit(True).alias("resident"))
    return visitors.union(residents)


def _linked(rows: pa.Table, least: float) -> pa.Table:
    """Links between one tile of visitors and one of residents: counts by vector, and one star per connected set."""
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    resident = rows["resident"].to_numpy()
    x = np.array([np.frombuffer(v.as_py()) for v in rows["unit"]])
    turned = x @ rotation(x.shape[1])
    blocks = _blocks(x.shape[1], least)
    block = rows["block"][0].as_py()
    part, budget = blocks[block]
    guests, hosts = np.flatnonzero(~resident), np.flatnonzero(resident)
    counts, left, right = np.zeros(len(node), np.int64), [np.empty(0, int)], [np.empty(0, int)]
    size = (turned[:, part] ** 2).sum(axis=1)
    for k in range(0, len(guests), 256):
        some = guests[k:k + 256]
        apart = size[some, None] + size[None, hosts] - 2 * turned[some, part] @ turned[hosts, part].T
        i, j = np.nonzero((apart <= budget + SLACK) & (node[some, None] < node[None, hosts]))
        i, j = some[i], hosts[j]
        for c in range(0, len(i), 1 << 16):
            a, b = i[c:c + (1 << 16)], j[c:c + (1 << 16)]
            found = np.einsum("ij,ij->i", x[a], x[b]) >= least
            a, b = a[found], b[found]
            gap = (turned[a] - turned[b]) ** 2
            found = gap[:, part].sum(axis=1) <= budget
            for earlier, share in blocks[:block]:
                found &= gap[:, earlier].sum(axis=1) > share
            a, b = a[found], b[found]
            counts += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(
                b, copies[a], len(node)).astype(np.int64)
            left.append(a)
            right.append(b)
    root = local_roots(len(node), np.concatenate(left), np.concatenate(right))
    met = np.flatnonzero(counts)
    return pa.table({"node": node[met], "links": counts[met], "root": node[root[met]]})


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns
    are ignored.  Vectors link if their labels and lengths are equal and their
    cosine is ``least`` or more.  One with a null label or embedding, only
    zeros, or a null or non-finite component links with nothing.  ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable, and the vector with that id is kept.  Rows with one
    ``vec_id`` are taken as separate vectors.
    """
    usable = saved(_usable(vectors))
    distinct = saved(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    tiles = _tiled(_placed(distinct.select("node", "label", "unit", "copies"), least))
    found = saved(tiles.groupBy("label", "block", "cell", "visit_tile", "home_tile").applyInArrow(
        lambda rows: _linked(rows, least), "node long, links long, root long"))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select("node", "root"))
    merged = distinct.join(linked, "node", "left").join(roots, "node", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    known = usable.join(merged, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    alone = vectors.select(F.col("vec_id").cast("long")).join(known.select("vec_id").distinct(), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
