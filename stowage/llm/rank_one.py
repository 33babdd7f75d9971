"""Eigendecompositions that are kept up to date by adding one vector at a time.

``add_outer`` turns the decomposition of a symmetric matrix A into that of
A + v v'.  In the basis of A's eigenvectors the new eigenvalues are the roots of
the secular equation ``1 + sum(z_i ** 2 / (d_i - x)) = 0``, one in each gap
between the old ones.  Directions that v doesn't touch, and all but one of those
that share an eigenvalue, are deflated first: they keep their eigenvalues.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Spectrum:
    """``n`` vectors: their mean and the eigendecomposition of their centred scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectrum(dims: int) -> Spectrum:
    return Spectrum(0, np.zeros(dims), np.zeros(dims), np.eye(dims))


def _merge_equal(d: np.ndarray, z: np.ndarray, q: np.ndarray, tolerance: float) -> None:
    """Turn the axes of (nearly) equal eigenvalues so that only the last one has a part in z; in place."""
    touched = np.flatnonzero(np.abs(z) > tolerance)
    i, j = touched[:-1], touched[1:]
    if not ((d[j] - d[i]) * np.abs(z[i] * z[j]) <= tolerance * (z[i] ** 2 + z[j] ** 2)).any():
        return
    for i, j in zip(i, j):
        r = np.hypot(z[i], z[j])
        c, s = z[j] / r, z[i] / r
        if (d[j] - d[i]) * abs(c * s) <= tolerance:
            z[i], z[j] = 0.0, r
            q[:, i], q[:, j] = c * q[:, i] - s * q[:, j], s * q[:, i] + c * q[:, j]
            d[i], d[j] = c * c * d[i] + s * s * d[j], s * s * d[i] + c * c * d[j]


def _secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``d[i] - x[j]`` for every root ``x[j]`` of the secular equation of ascending ``d`` and nonzero ``z``.

    Each root is sought as its distance from the nearer of the poles beside it,
    so that small differences keep their digits.
    """
    z2 = z * z
    right = np.append(d[1:], d[-1] + z2.sum())
    poles = d[:, None]
    middle = (d + right) / 2
    rising = 1 + (z2[:, None] / (poles - middle)).sum(0) >= 0  # the root lies in the left half
    origin = np.where(rising | (np.arange(len(d)) == len(d) - 1), d, right)
    gaps = poles - origin
    low, high = np.where(rising, d, middle) - origin, np.where(rising, middle, right) - origin
    for _ in range(70):
        x = (low + high) / 2
        with np.errstate(divide="ignore"):
            up = 1 + (z2[:, None] / (gaps - x)).sum(0) < 0
        low, high = np.where(up, x, low), np.where(up, high, x)
    return gaps - (low + high) / 2


def add_outer(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``vectors diag(values) vectors' + v v'``."""
    d, q, z = values.copy(), vectors.copy(), vectors.T @ v
    tolerance = 8 * _EPS * max(np.abs(d).max(), float(z @ z))
    if tolerance == 0:
        return d, q
    small = np.sqrt(tolerance * _EPS)
    _merge_equal(d, z, q, tolerance)
    live = np.flatnonzero(np.abs(z) > small)
    live = live[np.argsort(d[live], kind="stable")]
    live = live[np.append(np.diff(d[live]) > 0, True)] if len(live) else live
    if len(live):
        differences = _secular_roots(d[live], z[live])
        # The vector for which the computed roots are exact; it keeps the new axes at right angles.
        old = d[live][:, None] - d[live][None, :]
        np.fill_diagonal(old, -1.0)
        ratio = differences / np.where(np.eye(len(live), dtype=bool), -1.0, old)
        exact = np.sqrt(np.abs(ratio.prod(1))) * np.sign(z[live])
        axes = exact[:, None] / differences
        axes /= np.linalg.norm(axes, axis=0)
        q[:, live] = q[:, live] @ axes
        d[live] = d[live] - np.diag(differences)
    order = np.argsort(d, kind="stable")
    return d[order], q[:, order]


def merged(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both: one update for each axis of ``b``, one for the means."""
    if not a.n or not b.n:
        return a if a.n else b
    n, step = a.n + b.n, b.mean - a.mean
    values, vectors = a.values, a.vectors
    for size, axis in zip(b.values, b.vectors.T):
        if size > 0:
            values, vectors = add_outer(values, vectors, np.sqrt(size) * axis)
    values, vectors = add_outer(values, vectors, np.sqrt(a.n * b.n / n) * step)
    return Spectrum(n, a.mean + step * (b.n / n), values, vectors)


def with_rows(a: Spectrum, rows: np.ndarray) -> Spectrum:
    """``a`` after all ``rows`` (vectors) joined it.

    The centred rows are first turned into at most as many as they have
    dimensions, with the same scatter matrix; each is one update.
    """
    if not len(rows):
        return a
    mean = rows.mean(0)
    centred = np.linalg.qr(rows - mean, mode="r")
    values, vectors = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
    if a.n:
        values, vectors = a.values, a.vectors
    for row in centred:
        values, vectors = add_outer(values, vectors, row)
    if not a.n:
        return Spectrum(len(rows), mean, values, vectors)
    n, step = a.n + len(rows), mean - a.mean
    values, vectors = add_outer(values, vectors, np.sqrt(a.n * len(rows) / n) * step)
    return Spectrum(n, a.mean + step * (len(rows) / n), values, vectors)
