"""Leading eigenpairs of a large symmetric matrix that is known only by its products.

A block Krylov iteration: a basis of bounded size grows by the product of its newest block,
and is cut back to its best directions when full.  Each product is one pass over the data,
so the matrix itself, with its side squared, is never formed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BLOCK = 64          # vectors multiplied in one pass: fewer take more passes, but fewer products in all
BASIS = 1536        # vectors held, unless more than a third of them are asked for
CONVERGED = 1e-12   # largest error of a found pair's product, in parts of the largest eigenvalue
WEAKEST = 1e-6      # in the same parts: weaker pairs drown in rounding and are sought without the stronger
NOTHING = 1e-20     # likewise: what is left of a product when no pair is left


def _orthonormal(block: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Orthonormal vectors that span `block` outside `bases`; any others replace what vanishes."""
    for _ in range(3):
        for basis in bases:
            block = block - basis @ (basis.T @ block)
        block, _ = np.linalg.qr(block)
    return block


def _strongest(product, found: np.ndarray, k: int, nothing: float, draw) -> tuple[np.ndarray, np.ndarray]:
    """Up to `k` of the largest eigenpairs orthogonal to `found`, without those far weaker than the first."""
    free = len(found) - found.shape[1]
    width = min(free, BLOCK, max(2 * k, 32))
    most = min(free, max(BASIS, 3 * (k + width)))
    held, size, tried = np.empty((len(found), most), order="F"), 0, 0  # the basis is the first `size` columns
    inner = np.zeros((0, 0))
    block = _orthonormal(draw.standard_normal((len(found), width)), found)
    while True:
        rest = product(block)
        rest -= found @ (found.T @ rest)
        if not size and np.linalg.norm(rest) <= nothing:
            return np.zeros(0), np.zeros((len(found), 0))
        old, size = size, size + block.shape[1]
        held[:, old:size] = block
        basis = held[:, :size]
        cross = basis.T @ rest
        inner = np.block([[inner, cross[:old]], [cross[:old].T, (cross[old:] + cross[old:].T) / 2]])
        rest -= basis @ cross
        full = size + min(width, free - size) > most
        if full or size == free or 8 * size >= 9 * tried:  # a large basis is decomposed less often
            tried = size
            values, vectors = np.linalg.eigh(inner)
            values, vectors = values[::-1], vectors[:, ::-1]
            strong = np.count_nonzero(values[:k] >= WEAKEST * values[0])
            errors = np.linalg.norm(rest @ vectors[old:, :strong], axis=0)
            if size == free or errors.max() <= CONVERGED * values[0]:
                return values[:strong], basis @ vectors[:, :strong]
        if full:
            size = tried = k + width
            held[:, :size] = basis @ vectors[:, :size]
            inner = np.diag(values[:size])
        block = _orthonormal(rest[:, :free - size], found, held[:, :size])


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dim: int, k: int,
                       seed: int = 1234) -> tuple[np.ndarray, np.ndarray]:
    """The `k` largest eigenvalues, descending, and their vectors as columns; fewer if the rest are 0.

    `product` multiplies a positive semidefinite matrix of side `dim` by the columns it is given."""
    draw = np.random.default_rng(seed)
    values, vectors = np.zeros(0), np.zeros((dim, 0))
    while values.size < min(k, dim):
        nothing = NOTHING * values[0] if values.size else 0.0
        more, found = _strongest(product, vectors, min(k, dim) - values.size, nothing, draw)
        if more.size == 0:
            break
        values, vectors = np.append(values, more), np.hstack([vectors, found])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
