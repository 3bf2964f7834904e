"""Leading eigenvalues and eigenvectors of a symmetric matrix."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder's reduction: diagonal, off-diagonal, and the reflections in the order applied.

    Reflection k is a unit vector that acts on the dimensions after k, or is zero.
    """
    a = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        size = np.linalg.norm(v)
        if length > 0:
            v /= size
        reflections.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``values``: the negative terms of its Sturm sequence."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) * _EPS + np.finfo(np.float64).tiny
    term, below = np.ones(len(values)), np.zeros(len(values), np.int64)
    for d, e in zip(diagonal, np.insert(off, 0, 0)):
        term = d - values - e * e / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` greatest eigenvalues in falling order, each by bisection to the last digit."""
    radius = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    top = min(top, len(diagonal))
    low = np.full(top, (diagonal - radius).min())
    high = np.full(top, (diagonal + radius).max())
    wanted = len(diagonal) - 1 - np.arange(top)
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        under = count_below(diagonal, off, middle) > wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)
    return (low + high) / 2


def _solved(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - value) x = right for the tridiagonal T, by elimination with row exchanges."""
    n = len(diagonal)
    # The rows above the diagonal fill up to two places to the right.
    main, upper, second = diagonal - value, np.append(off, 0.0), np.zeros(n)
    x = right.copy()
    for k in range(n - 1):
        under = [off[k], main[k + 1], upper[k + 1]]
        if abs(under[0]) > abs(main[k]):
            under, (main[k], upper[k], second[k]) = [main[k], upper[k], second[k]], under
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(main[k]) < least:
            main[k] = least
        factor = under[0] / main[k]
        main[k + 1], upper[k + 1] = under[1] - factor * upper[k], under[2] - factor * second[k]
        x[k + 1] -= factor * x[k]
    if abs(main[-1]) < least:
        main[-1] = least
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= upper[k] * x[k + 1]
        if k + 2 < n:
            x[k] -= second[k] * x[k + 2]
        x[k] /= main[k]
    return x


def leading_eigenpairs(matrix: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` greatest eigenvalues in falling order, and a unit eigenvector for each as rows.

    The matrix becomes tridiagonal, bisection finds the values and inverse
    iteration the vectors. Vectors whose values lie close together are kept at
    right angles to each other, so equal values give a basis of their space.
    """
    if not len(matrix):
        return np.empty(0), np.empty((0, 0))
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_values(diagonal, off, top)
    size = np.abs(diagonal).max() + np.abs(off).max(initial=0)
    least = _EPS * size or 1.0
    vectors = np.zeros((len(values), len(diagonal)))
    random = np.random.default_rng(0)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            first = k
        cluster = vectors[first:k]
        x = random.normal(size=len(diagonal))
        for _ in range(5):
            x = _solved(diagonal, off, value, x / np.linalg.norm(x), least)
            # Twice, as the first pass leaves rounding errors of the size of what it takes away.
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= cluster.T @ (cluster @ x)
        vectors[k] = x / np.linalg.norm(x)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ v, v)
    return values, vectors
