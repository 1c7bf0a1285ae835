"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

The matrix V is brought to tridiagonal form T, which has the same
eigenvalues.  Factoring T - s I = L D Lt costs one pass, is reliable without
pivoting, and has as many positive pivots in D as there are eigenvalues
above s.  Such counts isolate each wanted eigenvalue in an interval of its
own.  From there, Rayleigh quotient iteration on V converges cubically to the
eigenvalue and its vector.  In the end, counts just below and above the
values found certify that each has the number it is given.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
#: Eigenvalues below this share of the matrix's norm are taken for 0: rounding in the sums behind it may be as large.
NEGLIGIBLE = 1e-11


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar matrix, by Householder reflections."""
    a = np.array(matrix, float)
    beside = np.zeros(max(len(a) - 1, 0))
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        length = -np.copysign(np.linalg.norm(mirror), mirror[0])
        beside[i] = length
        mirror[0] -= length
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        rest = a[i + 1:, i + 1:]
        turned = rest @ mirror
        turned -= (mirror @ turned) * mirror
        rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    if len(a) > 1:
        beside[-1] = a[-1, -2]
    return np.diag(a).copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    smallest = EPSILON * max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0), 1e-290) * EPSILON
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for value, off in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        pivot = value - shifts - off * off / pivot
        count += pivot > 0
    return count


def _iterate(matrix: np.ndarray, low: float, high: float, before: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, across the vectors found ``before``."""
    scale = np.abs(matrix).sum(axis=1).max()
    value, vector, error = (low + high) / 2, start, np.inf
    for step in range(60):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 4 * EPSILON * scale) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - before.T @ (before @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        found = float(vector @ image)
        last, error = error, float(np.linalg.norm(image - found * vector))
        # The first steps keep the shift in the middle, so that they turn to the interval's own vector.
        if step >= 3 and low <= found <= high:
            value = found
            if error <= 4 * EPSILON * scale or (error >= last / 2 and error <= 1e3 * EPSILON * scale):
                break
    return found, vector


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit vectors as rows.

    Only positive eigenvalues that are not negligible are returned.  Equal ones
    get vectors at right angles.
    """
    if not len(matrix):
        return np.zeros(0), np.zeros((0, 0))
    matrix = (matrix + matrix.T) / 2
    diagonal, beside = tridiagonal(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max())
    least = NEGLIGIBLE * bound
    most = min(most, int(count_above(diagonal, beside, np.array([least]))[0]))
    number = np.arange(1, most + 1)
    low, high = np.full(most, least), np.full(most, bound * (1 + 4 * EPSILON))

    def halve(unsure: np.ndarray) -> None:
        middle = (low + high) / 2
        reached = count_above(diagonal, beside, middle) >= number
        low[unsure & reached] = middle[unsure & reached]
        high[unsure & ~reached] = middle[unsure & ~reached]

    while True:
        alone = count_above(diagonal, beside, low) - count_above(diagonal, beside, high) <= 1
        wide = high - low > 16 * EPSILON * bound
        if not (wide & ~alone).any():
            break
        halve(wide & ~alone)
    values, vectors = np.zeros(most), np.zeros((most, len(matrix)))
    drawn = np.random.default_rng(11)
    # The counts belong to the tridiagonal form, whose eigenvalues may be off by some roundings.
    margin = 16 * len(matrix) * EPSILON * bound
    for k in range(most):
        while True:
            values[k], vectors[k] = _iterate(matrix, low[k] - margin, high[k] + margin, vectors[:k],
                                             drawn.standard_normal(len(matrix)))
            around = count_above(diagonal, beside, np.array([values[k] - margin, values[k] + margin]))
            if around[1] < k + 1 <= around[0]:
                break
            if high[k] - low[k] <= 16 * EPSILON * bound:
                raise ArithmeticError(f"eigenvalue {k + 1} could not be certified")
            for _ in range(4):
                halve(number == k + 1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]
