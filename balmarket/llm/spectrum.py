"""Keeps the eigenvectors of a growing covariance up to date, one vector at a time.

A symmetric matrix is held as eigenvalues ``d`` and eigenvectors ``Q``. Adding
``w * u u'`` moves its eigenvalues to the roots of the secular equation
``1 + w * sum(z_j ** 2 / (d_j - x)) = 0`` with ``z = Q' u``; exactly one root
lies above each eigenvalue and below the next.
"""

import numpy as np

EPS = np.finfo(float).eps


def roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """``d_j - x_i`` for every root ``x_i`` of ``1 + sum(z2_j / (d_j - x))`` and every ``d_j``.

    ``d`` ascends without repeats and ``z2`` is positive. Each root is sought
    from the nearer end of its interval, so even the smallest differences are
    exact to the last digits.
    """
    n = len(d)
    row = np.arange(n)
    ends = np.append(d[1:], d[-1] + z2.sum())
    half = (ends - d) / 2
    middle = 1 + (z2 / (d - d[:, None] - half[:, None])).sum(axis=1)
    upper = (middle < 0) & (row < n - 1)
    base = d - np.where(upper, ends, d)[:, None]
    low = np.where(upper, -half, np.where(middle < 0, half, 0.0))
    high = np.where(upper, 0.0, np.where(middle < 0, 2 * half, half))
    x = (low + high) / 2
    before = row <= row[:, None]
    for _ in range(60):
        apart = base - x[:, None]
        terms = z2 / apart
        f = 1 + terms.sum(axis=1)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        if (np.abs(f) <= 4 * EPS * n * (1 + np.abs(terms).sum(axis=1))).all():
            break
        # Two poles at the ends of the interval stand for all others on their side.
        slopes = terms / apart
        left = (slopes * before).sum(axis=1)
        right = slopes.sum(axis=1) - left
        p = apart[row, row]
        q = np.where(row < n - 1, apart[row, np.minimum(row + 1, n - 1)], p + 2 * half)
        a = (p + q) * f - p * q * (left + right)
        b = p * q * f
        c = f - p * left - q * right
        with np.errstate(all="ignore"):
            root = np.sqrt(np.abs(a * a - 4 * b * c))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        better = x + step
        x = np.where((better > low) & (better < high), better, (low + high) / 2)
    return base - x[:, None]


def add(d: np.ndarray, q: np.ndarray, u: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``q diag(d) q' + weight * u u'``; weight is positive.

    Directions that the new vector does not touch stay as they are, and of
    equal eigenvalues only one takes part.
    """
    z = q.T @ u * np.sqrt(weight)
    tolerance = 8 * EPS * max(d[-1], z @ z)
    if tolerance == 0:
        return d, q
    taking = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tolerance)
    if (np.diff(d[taking]) <= tolerance).any():
        d, q = d.copy(), q.copy()
        for i, j in zip(taking[:-1], taking[1:]):
            if d[j] - d[i] <= tolerance:
                # Turns the two so that the vector lies along the second alone.
                size = np.hypot(z[i], z[j])
                c, s = z[j] / size, z[i] / size
                q[:, i], q[:, j] = c * q[:, i] - s * q[:, j], s * q[:, i] + c * q[:, j]
                z[i], z[j] = 0.0, size
        taking = taking[z[taking] != 0]
    if not len(taking):
        return d, q
    own, part = d[taking], z[taking]
    apart = roots(own, part * part)
    # The vector for which these roots are exact: it keeps the eigenvectors at right angles.
    gaps = own[:, None] - own
    np.fill_diagonal(gaps, 1.0)
    exact = np.sqrt(np.abs((-apart / gaps).prod(axis=0))) * np.sign(part)
    turn = exact[:, None] / apart.T
    turn /= np.sqrt((turn * turn).sum(axis=0))
    values, vectors = d.copy(), q.copy()
    values[taking] = own - apart[np.arange(len(own)), np.arange(len(own))]
    vectors[:, taking] = q[:, taking] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]
