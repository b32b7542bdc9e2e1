"""Singular values and right singular vectors of a small triangular matrix, to high accuracy.

Householder reflections make the matrix bidiagonal.  The differential quotient-difference algorithm
with shifts (dqds) finds its singular values; it only adds, multiplies and divides positive numbers, so
small values are as accurate as large ones.  A twisted factorisation at each value gives its vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Values this close to the next larger one get vectors that are made orthogonal one by one.
CLOSE = 1e-3


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``b``, superdiagonal ``f`` and orthogonal ``p`` with ``matrix = u @ B @ p.T`` for some ``u``."""
    a, d = matrix.astype(float), matrix.shape[1]
    a = np.vstack([a, np.zeros((max(0, d - len(a)), d))])
    p = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(d):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < d - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            p[:, k + 1 :] -= 2 * np.outer(p[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), p


def _smallest_at_least(q: list[float], e: list[float]) -> float:
    """A lower bound of the smallest squared singular value: one over the squared norm of the inverse."""
    if min(q) == 0:
        return 0.0
    row, total = 1 / q[-1], 1 / q[-1]
    for qi, ei in zip(reversed(q[:-1]), reversed(e), strict=True):
        row = (1 + ei * row) / qi
        total += row
    return 1 / total if np.isfinite(total) else 0.0


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step: the factors of the product in reverse order minus ``shift``, if all stay positive."""
    new_q, new_e, d = [], [], q[0] - shift
    for qi, ei in zip(q[1:], e, strict=True):
        if d < 0:
            return None
        total = d + ei
        ratio = qi / total if total else 0.0
        new_q.append(total)
        new_e.append(ei * ratio)
        d = d * ratio - shift if total else qi - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(b: np.ndarray, f: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first."""
    found, blocks = [], [((b * b).tolist(), (f * f).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            small = [i for i, x in enumerate(e) if x <= (EPS * EPS) * (moved + min(q[i], q[i + 1]))]
            if small:
                cut = small[-1]
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = _smallest_at_least(q, e) * (1 - 64 * EPS)
            step = _shifted(q, e, shift)
            while step is None:
                shift = shift / 2 if shift > EPS * moved else 0.0
                step = _shifted(q, e, shift)
            (q, e), moved = step, moved + shift
        found.extend(moved + x for x in q)
    return np.sort(found)[::-1]


class Twisted:
    """Twisted factorisation of ``B.T @ B - value * I``: eliminated from both ends towards row ``at``."""

    def __init__(self, b: np.ndarray, f: np.ndarray, value: float):
        q, e, off, m = b * b, f * f, b[:-1] * f, len(b)
        tiny = EPS * EPS * max(float(q.max()), value, np.finfo(float).tiny)
        down, up = np.empty(m), np.empty(m)
        s, p = np.empty(m), np.empty(m)
        s[0] = -value
        for i in range(m):
            down[i] = q[i] + s[i] or tiny
            if i < m - 1:
                s[i + 1] = e[i] * s[i] / down[i] - value
        p[-1] = q[-1] - value
        for i in range(m - 2, -1, -1):
            up[i + 1] = e[i] + p[i + 1] or tiny
            p[i] = (p[i + 1] / up[i + 1] if e[i] else 1.0) * q[i] - value
        rest = s + p + value
        self.at = int(np.argmin(np.abs(rest)))
        self.left, self.right = off / down[:-1], off / up[1:]
        self.diagonal = np.concatenate([down[: self.at], [rest[self.at] or tiny], up[self.at + 1 :]])

    def solve(self, x: np.ndarray) -> np.ndarray:
        """A unit vector along the solution for the right-hand side ``x``."""
        at, y = self.at, x.astype(float)
        for i in range(1, at + 1):
            y[i] -= self.left[i - 1] * y[i - 1]
        for i in range(len(y) - 2, at - 1, -1):
            y[i] -= self.right[i] * y[i + 1]
        y /= self.diagonal
        for i in range(at - 1, -1, -1):
            y[i] -= self.left[i] * y[i + 1]
        for i in range(at + 1, len(y)):
            y[i] -= self.right[i - 1] * y[i - 1]
        return y / np.linalg.norm(y)


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``matrix``, up to ``count``, and their right vectors as columns.

    Values that rounding errors cannot tell from zero are left out.
    """
    b, f, p = bidiagonal(matrix)
    scale = max(np.abs(b).max(initial=0), np.abs(f).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((len(p), 0))
    b, f = b / scale, f / scale
    f[np.abs(f) <= EPS * np.minimum(np.abs(b[:-1]), np.abs(b[1:]))] = 0
    values = squared_singular_values(b, f)
    values = values[: count][values[:count] > (len(b) * EPS) ** 2 * values[0]]
    vectors = np.zeros((len(b), len(values)))
    random = np.random.default_rng(0)
    for k, value in enumerate(values):
        near = [j for j in range(k) if values[j] - value <= CLOSE * values[j]]
        known, factors = vectors[:, near], Twisted(b, f, value)
        x = np.zeros(len(b))
        x[factors.at] = 1
        if near:
            x = random.normal(size=len(b))
        for _ in range(4 if near else 2):
            x = factors.solve(x - known @ (known.T @ x))
        for _ in range(2):
            x -= vectors[:, :k] @ (vectors[:, :k].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    return values * scale**2, p @ vectors
