"""Singular values and right singular vectors of a small triangular matrix.

Householder reflections make the matrix bidiagonal. The differential quotient-
difference algorithm with shifts (dqds) then finds every singular value to high
relative accuracy, and a twisted factorisation gives each one's vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, upper diagonal, V) with a = U B V' for an orthogonal U that is not kept."""
    a, n = np.array(a, float), a.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0:
            return None
        u = x.copy()
        u[0] += np.copysign(size, x[0])
        return u / np.linalg.norm(u)

    for i in range(n):
        if (u := reflector(a[i:, i])) is not None:
            a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < n - 2 and (u := reflector(a[i, i + 1:])) is not None:
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform; None if the shift exceeds the smallest eigenvalue."""
    d, low = q[0] - shift, q[0] - shift
    new_q, new_e = [], []
    for i in range(len(e)):
        top = d + e[i]
        if d < 0 or top <= 0:
            return None
        new_q.append(top)
        ratio = q[i + 1] / top
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        low = min(low, d)
    if d < 0:
        return None
    new_q.append(d)
    return new_q, new_e, low


def eigenvalues(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling."""
    found: list[float] = []
    blocks = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        if not q:
            continue
        low = 0.0
        while len(q) > 1:
            # What is left of the coupling to the last value no longer changes it.
            if e[-1] <= _EPS ** 2 * (moved + q[-1]) or e[-1] < 1e-300:
                found.append(moved + q.pop())
                e.pop()
                continue
            cut = next((i for i in range(len(e) - 1) if e[i] <= _EPS ** 2 * (moved + min(q[i], q[i + 1]))
                        or e[i] < 1e-300), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller eigenvalue of the last two rows, a little reduced, never more than the last step allows.
            a, b, c = q[-2], q[-1], e[-1]
            half = (a + b + c) / 2
            shift = a * b / (half + max(half * half - a * b, 0.0) ** 0.5) * (1 - 1e-8) if half > 0 else 0.0
            shift = min(shift, low) if low > 0 else shift
            for attempt in (shift, shift / 4, shift / 64, 0.0):
                after = _step(q, e, attempt)
                if after is not None:
                    q, e, low = after
                    moved += attempt
                    break
            else:
                # A zero in the diagonal: one eigenvalue is zero, which an unshifted step moves to the end.
                q, e, low = [max(x, 1e-290) for x in q], e, 0.0
        found.append(moved + q[0])
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of B'B for one eigenvalue, from the twist with the smallest pivot."""
    tiny = _EPS ** 2 * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0)) + 1e-150
    a, n = np.where(np.abs(diagonal) > tiny, diagonal, tiny), len(diagonal)
    d, ratio = a * a, upper / a[:-1]  # B'B = L D L' with these ratios below L's diagonal
    floor = tiny * tiny
    # From the top and from the bottom, each in differences that keep small values exact.
    s, p, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = s[i] + d[i]
        down[i] = d[i] * ratio[i] / (pivot if abs(pivot) > floor else floor)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = upper[i] ** 2 + p[i + 1]
        share = d[i] / (pivot if abs(pivot) > floor else floor)
        up[i] = ratio[i] * share
        p[i] = p[i + 1] * share - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist + 1, n):
        z[i] = -up[i - 1] * z[i - 1]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of B'B, one column per value.

    Values closer than a thousandth of their size don't fix their vectors one by
    one. Such a group is made orthogonal, with inverse iteration from fresh
    starts where twisted factorisations found nearly the same vector twice.
    """
    tridiagonal = np.diag(diagonal ** 2 + np.concatenate([[0], upper ** 2]))
    tridiagonal += np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    rng, out, first = np.random.default_rng(0), np.zeros((len(diagonal), len(values))), 0
    for j, value in enumerate(values):
        z = _twisted(diagonal, upper, value)
        if j and values[j - 1] - value > 1e-3 * values[j - 1]:
            first = j
        group = out[:, first:j]
        rest = z - group @ (group.T @ z)
        if np.linalg.norm(rest) < 0.9:
            near = tridiagonal - (value + 4 * _EPS * values[0]) * np.eye(len(diagonal))
            rest = rng.standard_normal(len(diagonal))
            for _ in range(4):
                rest -= group @ (group.T @ rest)
                rest = np.linalg.solve(near, rest / np.linalg.norm(rest))
        rest -= group @ (group.T @ rest)
        rest /= np.linalg.norm(rest)
        rest -= group @ (group.T @ rest)
        out[:, j] = rest / np.linalg.norm(rest)
    return out


def directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(squared singular values, unit right vectors as columns, sum of all squares) of ``r``.

    At most ``count`` of the largest; those that rounding can't tell from zero are left out.
    """
    size = np.abs(r).max(initial=0.0)
    if size == 0:
        return np.zeros(0), np.zeros((r.shape[1], 0)), 0.0
    diagonal, upper, v = bidiagonal(r / size)
    # Couplings that rounding can't tell from zero separate the matrix into blocks with vectors of their own.
    scale = np.abs(diagonal).max() + np.abs(upper).max(initial=0)
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= _EPS * scale) + 1).tolist(), len(diagonal)]
    found = []
    for a, b in zip(cuts, cuts[1:]):
        values = eigenvalues(diagonal[a:b], upper[a:b - 1])
        found += [(x, a, b, i) for i, x in enumerate(values)]
    top = max(x for x, *_ in found)
    chosen = sorted((f for f in found if f[0] > (4 * len(diagonal) * _EPS) ** 2 * top), reverse=True)[:count]
    z = np.zeros((len(diagonal), len(chosen)))
    for a, b in zip(cuts, cuts[1:]):
        at = [j for j, f in enumerate(chosen) if f[1] == a]
        if at:
            z[a:b, at] = right_vectors(diagonal[a:b], upper[a:b - 1], np.array([chosen[j][0] for j in at]))
    return np.array([f[0] for f in chosen]) * size ** 2, v @ z, float(sum(x for x, *_ in found)) * size ** 2
