"""Leading eigenvectors of a covariance matrix by spectrum slicing.

Factoring a shifted matrix as L D Lᵀ tells by the signs of D how many eigenvalues lie
above the shift. Halving an interval by such counts isolates the eigenvalue of a given
number; Rayleigh quotient iteration then converges to it with cubic speed. Counts on
both sides of the result certify that it is the one with that number.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    Pivots of one or two rows keep the factors small, so the count is that of a matrix
    within rounding error of the given one.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        column = np.abs(left[1:, 0])
        most = column.max(initial=0.0)
        pivot = [0]
        if abs(left[0, 0]) < _PIVOT * most:
            other = int(column.argmax()) + 1
            beside = np.abs(np.delete(left[other], other)).max()
            if abs(left[0, 0]) * beside < _PIVOT * most**2:
                pivot = [other] if abs(left[other, other]) >= _PIVOT * beside else [0, other]
        rest = np.delete(np.arange(len(left)), pivot)
        block, side = left[np.ix_(pivot, pivot)], left[np.ix_(rest, pivot)]
        if len(pivot) == 2:
            above += 1  # such a block has one eigenvalue of either sign
        elif block[0, 0] == 0:  # then its row is empty, too
            left = left[1:, 1:]
            continue
        else:
            above += int(block[0, 0] > 0)
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return above


def _solve(matrix: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), right)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        return np.linalg.solve(matrix - (shift + least) * np.eye(len(matrix)), right)


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, least: float, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from near ``shift``, at right angles to the vectors found before."""
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    for step in range(30):
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        if step > 1:  # the first solutions only turn the vector towards the isolated eigenvalue
            shift = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - shift * vector) <= least:
                break
        vector = _solve(matrix, shift, vector, least)
    return shift, vector


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that are 0 within rounding error are left out, so there may be fewer.
    Equal eigenvalues give vectors at right angles to each other.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    least = 4 * max(size, 1) * np.finfo(float).eps * bound
    values, vectors = [], np.empty((0, size))
    for number in range(1, min(count, size) + 1):
        low, high = 4 * least, 1.01 * bound
        inside = eigenvalues_above(matrix, low)
        if bound == 0 or inside < number:
            break
        over = 0
        while True:
            if inside - over == 1 or high - low <= least:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, least, number)
                certain = eigenvalues_above(matrix, value - 2 * least) >= number > eigenvalues_above(matrix, value + 2 * least)
                if certain or high - low <= least:
                    break
            middle = (low + high) / 2
            found = eigenvalues_above(matrix, middle)
            low, inside, high, over = (middle, found, high, over) if found >= number else (low, inside, middle, found)
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors
