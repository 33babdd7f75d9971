"""Whiten vectors: give their leading principal components unit variance.

The covariance matrix is never summed up.  Each partition keeps the
eigendecomposition of its own vectors and updates it by one vector at a time
(``rank_one``); the partitions' spectra are combined by the same updates, in a
tree.  A last pass over the data then forms the covariance in the basis found
(Rayleigh-Ritz), whose small corrections bring the components to full precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import saved
from stowage.llm.rank_one import Spectrum, empty_spectrum, merged, with_rows

FAN_IN = 16
BATCH_ROWS = 20_000
_LARGEST = float(1 << 40)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the floor of ``scale`` times each entry, for vectors that can be used.

    Left out are vectors that are null or empty, that hold null or non-finite
    entries or entries beyond 2 ** 40 after scaling, or whose length is not the
    most frequent one (of two, the larger).
    """
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < _LARGEST))
    sound = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.coalesce(usable, F.lit(False)))
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sound.where(F.size("embedding") == (length.n if length else 0)).select("vec_id", x.alias("x"))


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _packed(spectrum: Spectrum, part: int) -> pa.RecordBatch:
    numbers = np.concatenate((spectrum.mean, spectrum.values, spectrum.vectors.ravel()))
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "n": pa.array([spectrum.n], pa.int64()),
                                       "numbers": pa.array([numbers.tobytes()], pa.binary())})


def _unpacked(n: int, data: bytes, dims: int) -> Spectrum:
    numbers = np.frombuffer(data)
    return Spectrum(n, numbers[:dims], numbers[dims:2 * dims], numbers[2 * dims:].reshape(dims, dims))


_SPECTRA = "part long, n long, numbers binary"


def fit_spectrum(points: DataFrame, dims: int) -> Spectrum:
    """The spectrum of all rows of ``points.x``, combined from those of its partitions."""
    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, waiting, part = empty_spectrum(dims), [], 0
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
                waiting.append(_matrix(batch["x"], dims).astype(float))
            if sum(map(len, waiting)) >= BATCH_ROWS:
                spectrum, waiting = with_rows(spectrum, np.concatenate(waiting)), []
        if waiting:
            spectrum = with_rows(spectrum, np.concatenate(waiting))
        if spectrum.n:
            yield _packed(spectrum, part)

    def combine(rows: pa.Table) -> pa.Table:
        total = empty_spectrum(dims)
        for row in rows.sort_by("part").to_pylist():
            total = merged(total, _unpacked(row["n"], row["numbers"], dims))
        return pa.Table.from_batches([_packed(total, rows["part"][0].as_py() // FAN_IN)])

    spectra = saved(points.select(F.spark_partition_id().cast("long").alias("part"), "x").mapInArrow(fit, _SPECTRA))
    parts = spectra.agg(F.max("part")).first()[0]
    while parts is not None and parts > 0:
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(combine, _SPECTRA)
        parts //= FAN_IN
    top = spectra.first()
    return _unpacked(top.n, top.numbers, dims) if top else empty_spectrum(dims)


def _second_moments(points: DataFrame, axes: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the centred rows projected on the columns of ``axes``."""
    dims, k = axes.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            y = centred(_matrix(batch["x"], dims), n, sums) @ axes
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(k * k), pa.int32()), "value": total.ravel()})

    cells = points.select("x").mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    out = np.zeros(k * k)
    for at, value in cells:
        out[at] = value
    return out.reshape(k, k) / n


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows of whole numbers less their mean ``sums / n``; the difference is rounded once."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of ``(n * x - sums) ** 2`` of each row, exactly; null where it exceeds a long."""
    widest = max(int(np.abs(x).max(initial=0)) * n, int(np.abs(sums).max())) * 2
    if widest ** 2 * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(v) if v < 1 << 63 else None for v in exact]


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whiten(vectors: DataFrame, scale: int = 256, components: int = 4) -> DataFrame:
    """Every vector on the leading ``components`` principal axes, in units of their standard deviation.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored,
    and so are vectors that ``whole_vectors`` leaves out.  The axes are fitted
    to each distinct vector of whole numbers once, so copies have no weight.

    Returns one row per vector and component: ``n``, the number of distinct
    vectors; ``deviation``, the squared distance from their mean times
    ``n ** 2``, exact, or null where it exceeds a long; ``whitened``;
    ``explained``, the component's share of all variance; ``identity_error``,
    the largest difference of the whitened vectors' covariance from the
    identity.  An axis along which the vectors don't differ gives ``whitened``
    and ``explained`` 0 and doesn't count for the error.  An empty table gives
    no rows.
    """
    points = saved(whole_vectors(vectors, scale))
    distinct = saved(points.select("x").distinct())
    some = distinct.select(F.size("x").alias("dims")).first()
    if some is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    dims = some.dims
    totals = dict(distinct.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v")).collect())
    sums = np.array([totals[i] for i in range(dims)], np.int64)
    n = distinct.count()

    axes = fit_spectrum(distinct, dims).vectors[:, ::-1]
    values, turned = np.linalg.eigh(_second_moments(distinct, axes, n, sums))
    axes = np.linalg.qr(axes @ turned[:, ::-1])[0]
    values = np.maximum(values[::-1], 0)
    k = min(components, dims)
    spread = values[:k] > values[0] * dims * np.finfo(float).eps
    scaled = np.where(spread, axes[:, :k] / np.sqrt(np.where(spread, values[:k], 1)), 0.0)
    explained = np.where(spread, values[:k] / (values.sum() or 1), 0.0)
    error = float(np.abs(_second_moments(distinct, scaled, n, sums) - np.diag(spread.astype(float))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], dims)
            rows = len(x) * k
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(rows, n), pa.int64()),
                "deviation": pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                "whitened": (centred(x, n, sums) @ scaled).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(rows, error)})

    return points.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, WHITENED)
