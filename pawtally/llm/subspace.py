"""Matrix-free computation of the leading eigenvectors of a covariance matrix.

A block of vectors is multiplied by a Chebyshev polynomial of the matrix, which is bounded by 1 on
the unwanted end of the spectrum and grows as fast as any polynomial can above it. QR and
Rayleigh-Ritz then refine the eigenvector estimates until their residuals are within tolerance (Zhou,
Saad, Tiago and Chelikowsky, "Self-consistent-field calculations using Chebyshev-filtered subspace
iteration", 2006). Each product takes one pass over the data; the matrix is never materialized.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from math import acosh, ceil, log
from typing import NamedTuple

import numpy as np

MatMulFn = Callable[[np.ndarray], np.ndarray]

_MAX_DEGREE = 16
_MIN_SPARE_COLUMNS = 8
_CYCLES_PER_WIDTH = 8

# Amplifying one direction by much more than this would lose the others to rounding error.
_MAX_GAIN = 1e10


class RitzPairs(NamedTuple):
    """Approximate eigenpairs in descending eigenvalue order, with their matrix-vector products."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray

    @property
    def residuals(self) -> np.ndarray:
        """The residual norm of each eigenpair, which bounds its backward error."""
        return np.linalg.norm(self.products - self.vectors * self.values, axis=0)


def compute_top_eigenpairs(
    matmul: MatMulFn, dimension: int, k: int, tolerance: float = 1e-13, seed: int = 0
) -> RitzPairs:
    """Return the top ``k`` eigenpairs, with residuals within ``tolerance`` times the top eigenvalue.

    No polynomial can separate a tight cluster of eigenvalues that extends past the block's spare
    columns, so the block is widened when convergence is slow. A block that spans the full space
    gives an exact result.
    """
    rng, k = np.random.default_rng(seed), min(k, dimension)
    block = rng.standard_normal((dimension, k + max(k // 2, _MIN_SPARE_COLUMNS)))
    lower_bound = None
    for iteration in itertools.count(1):
        ritz = _rayleigh_ritz(matmul, block)
        abs_tolerance = tolerance * ritz.values[0]
        if len(ritz.values) == dimension or ritz.residuals[:k].max() <= abs_tolerance:
            return RitzPairs(*(array[..., :k] for array in ritz))
        if lower_bound is None:
            lower_bound = _estimate_min_eigenvalue(matmul, ritz)
        if ritz.values[-1] < lower_bound:
            lower_bound = 0.0
        block = _apply_polynomial_filter(matmul, ritz, k, lower_bound, abs_tolerance)
        if iteration % _CYCLES_PER_WIDTH == 0:
            block = np.hstack([block, rng.standard_normal(block.shape)])


def _rayleigh_ritz(matmul: MatMulFn, block: np.ndarray) -> RitzPairs:
    basis = np.linalg.qr(block).Q
    products = matmul(basis)
    values, rotation = np.linalg.eigh(basis.T @ products)
    return RitzPairs(
        values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]
    )


def _estimate_min_eigenvalue(matmul: MatMulFn, ritz: RitzPairs) -> float:
    """Estimate the smallest eigenvalue with one Krylov step.

    A tighter lower bound narrows the interval to damp, which takes fewer passes over the data.
    """
    expanded = _rayleigh_ritz(matmul, np.hstack([ritz.vectors, ritz.products]))
    return max(expanded.values[-1] - expanded.residuals[-1], 0.0)


def _apply_polynomial_filter(
    matmul: MatMulFn, ritz: RitzPairs, k: int, lower_bound: float, abs_tolerance: float
) -> np.ndarray:
    """Filter the block to damp the spectrum between ``lower_bound`` and the smallest Ritz value.

    Converged leading vectors are locked: they stay unchanged and are projected out of the others.
    """
    num_locked = int(np.argmax(ritz.residuals > abs_tolerance))
    locked_vectors = ritz.vectors[:, :num_locked]
    centre = (ritz.values[-1] + lower_bound) / 2
    radius = max((ritz.values[-1] - lower_bound) / 2, abs_tolerance)

    def estimate_degree(gain: float, eigenvalue: float) -> float:
        return log(2 * gain) / acosh(max((eigenvalue - centre) / radius, 1 + 1e-9))

    def shift_and_deflate(block: np.ndarray, product: np.ndarray) -> np.ndarray:
        shifted = (product - centre * block) / radius
        return shifted - locked_vectors @ (locked_vectors.T @ shifted)

    required_degree = estimate_degree(
        ritz.residuals[:k].max() / abs_tolerance, ritz.values[k - 1]
    )
    degree = min(
        ceil(required_degree),
        int(estimate_degree(_MAX_GAIN, ritz.values[num_locked])),
        _MAX_DEGREE,
    )
    previous = ritz.vectors[:, num_locked:]
    current = shift_and_deflate(previous, ritz.products[:, num_locked:])
    for _ in range(1, degree):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return np.hstack([locked_vectors, current])
