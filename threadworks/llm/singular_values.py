"""Right singular vectors of a small triangular matrix by the qd algorithm.

Householder reflections make the matrix bidiagonal. The differential qd transform with
shifts finds the squared singular values to high relative accuracy, from the smallest
up. Each vector then comes from a twisted factorisation, which joins a factorisation from the
top with one from the bottom where the two fit best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) of a square matrix: r = U B V' with orthogonal U and V."""
    a, n = np.array(r, float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(n):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < n:
            w = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step: new q and e, and the running differences d."""
    d = q[0] - shift
    new_q, new_e, seen = [], [], [d]
    for i, x in enumerate(e):
        total = d + x
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(x * ratio)
        d = d * ratio - shift
        seen.append(d)
    return [*new_q, d], new_e, seen


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, falling."""
    found, waiting = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while waiting:
        q, e, moved = waiting.pop()
        while len(q) > 1:
            small = EPS**2 * (max(q) + moved)
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (moved + q[i + 1]) or e[i] <= small * EPS), None)
            if cut is not None:
                waiting.append((q[cut + 1 :], e[cut + 1 :], moved))
                q, e = q[: cut + 1], e[:cut]
                continue
            # The differences of a step without shift are the inverse's diagonal, so this never passes the smallest value.
            plain = _transform(q, e, 0.0)
            shift = 1 / sum(1 / d for d in plain[2]) if min(plain[2]) > 0 else 0.0
            while shift > 0:
                made = _transform(q, e, shift)
                if min(made[2]) >= 0:
                    break
                shift = shift / 2 if shift > small else 0.0
            q, e, _ = made if shift > 0 else plain
            moved += shift
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How well the two factorisations fit at each place, and both sets of multipliers."""
    n = len(diagonal)
    tiny = EPS * EPS * (np.abs(diagonal).max() ** 2 + value) + np.finfo(float).tiny
    q, ratio, square = diagonal**2, above / diagonal[:-1], above**2
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + q[i]
        down[i] = diagonal[i] * above[i] / (pivot if pivot else tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = square[i] + p[i + 1]
        part = q[i] / (pivot if pivot else tiny)
        up[i] = ratio[i] * part
        p[i] = p[i + 1] * part - value
    return np.abs(s + p + value), down, up


def vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix without zeros above the diagonal, as columns."""
    found = np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values):
        fit, down, up = _twisted(diagonal, above, value)
        best, most = None, -1.0
        # Vectors of nearly equal values can meet at one place; the next best place then gives another.
        for at in np.argsort(fit, kind="stable")[:8]:
            z = np.zeros(len(diagonal))
            z[at] = 1
            for i in range(at - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(at, len(up)):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            free = z - found[:, :k] @ (found[:, :k].T @ z)
            own = np.linalg.norm(free)
            if own > most:
                best, most = free / own if own else z, own
            if own > 0.7:
                break
        best = best - found[:, :k] @ (found[:, :k].T @ best)
        found[:, k] = best / np.linalg.norm(best)
    return found


def leading(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, falling, and their right vectors as columns.

    Values that are zero within rounding are left out, so there can be fewer than ``count``.
    """
    size = np.abs(r).max(initial=0.0)
    if not size:
        return np.zeros(0), np.zeros((len(r), 0))
    diagonal, above, v = bidiagonal(r / size)
    limit = EPS * np.hypot(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    diagonal = np.where(np.abs(diagonal) < limit / 16, limit / 16, diagonal)
    above[np.abs(above) <= limit / 16] = 0.0
    ends = [*(np.flatnonzero(above == 0) + 1), len(diagonal)]
    values, parts, start = [], [], 0
    for end in ends:
        block = diagonal[start:end], above[start : end - 1]
        own = squared_values(*block)
        own = own[own > (len(r) * limit) ** 2][:count]
        made = np.zeros((len(r), len(own)))
        made[start:end] = vectors(*block, own) if end - start > 1 else 1.0
        values.append(own)
        parts.append(made)
        start = end
    values, z = np.concatenate(values), np.concatenate(parts, axis=1)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order] * size**2, v @ z[:, order]
