"""Incremental eigendecomposition of a scatter matrix using rank-one updates, without materializing the matrix.

After adding an outer product, the new eigenvalues are the roots of a secular equation (Bunch, Nielsen and
Sorensen, 1978). The new eigenvectors are computed from the roots alone to preserve orthogonality (Gu and
Eisenstat, 1994).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ROOT_STEPS = 200


class Block(NamedTuple):
    """Summary of a set of vectors: count, mean, and a centred scatter factor with at most one row per dimension."""

    count: int
    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, previous: "Block | None" = None) -> "Block":
        """Build a block from ``rows``, merged with ``previous`` if given.

        Orthogonal transforms preserve the centred rows' scatter, so QR can reduce a tall matrix to a square factor.
        """
        count, mean = len(rows), rows.mean(axis=0)
        directions = rows - mean
        if previous:
            count, mean, mean_correction = _merge_group_stats(
                previous.count, previous.mean, count, mean
            )
            directions = np.vstack([previous.directions, directions, mean_correction])
        return cls(
            count,
            mean,
            (
                np.linalg.qr(directions, mode="r")
                if len(directions) > len(mean)
                else directions
            ),
        )


def iter_blocks(batches: Iterable[np.ndarray], block_rows: int) -> Iterator[Block]:
    """Yield a block whenever at least ``block_rows`` rows have accumulated, then one for any remainder.

    Only one batch is held in memory at a time.
    """
    block = None
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = Block.of(batch[start : start + block_rows], block)
            if block.count >= block_rows:
                yield block
                block = None
    if block:
        yield block


@dataclass
class Spectrum:
    """Count, mean and centred scatter matrix eigenpairs of a set of vectors, in ascending eigenvalue order."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> "Spectrum":
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> "Spectrum":
        rows = flat[1:].reshape(-1, math.isqrt(len(flat)) - 1).copy()
        return cls(int(flat[0]), rows[0], rows[1], rows[2:])

    def flat(self) -> np.ndarray:
        return np.concatenate(
            [[self.count], self.mean, self.values, self.vectors.ravel()]
        )

    def add(self, block: Block) -> "Spectrum":
        """Add a block in place, with one rank-one update per direction and one for the between-group scatter."""
        self.count, self.mean, mean_correction = _merge_group_stats(
            self.count, self.mean, block.count, block.mean
        )
        for direction in [*block.directions, mean_correction]:
            self.values, self.vectors = rank_one_update(
                self.values, self.vectors, direction
            )
        return self

    def merge(self, other: "Spectrum") -> "Spectrum":
        """Merge ``other`` into this spectrum, with one rank-one update per eigenpair."""
        return self.add(
            Block(other.count, other.mean, (other.vectors * np.sqrt(other.values)).T)
        )


def _merge_group_stats(
    count: int, mean: np.ndarray, n_added: int, added_mean: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return two groups' combined count and mean, and the vector whose outer product is the between-group scatter."""
    delta, total = added_mean - mean, count + n_added
    return (
        total,
        mean + delta * (n_added / total),
        delta * math.sqrt(count * n_added / total),
    )


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs, in ascending order, after adding the outer product of ``direction`` with itself."""
    projection = direction @ eigvecs
    if not projection @ projection:
        return eigvals, eigvecs
    scale = max(eigvals[-1], projection @ projection)
    eigvals = eigvals.copy()
    eigvecs = eigvecs.copy()
    projection = projection / math.sqrt(scale)
    active = _deflate_eigenpairs(eigvals / scale, eigvecs, projection)
    if len(active):
        poles = eigvals[active] / scale
        roots, gaps = _solve_secular_equation(poles, projection[active] ** 2)
        pole_diffs = poles[None, :] - poles[:, None] - np.eye(len(poles))
        rotation = (
            np.copysign(np.sqrt((gaps / pole_diffs).prod(axis=0)), projection[active])
            / gaps
        )
        eigvals[active] = roots * scale
        eigvecs[:, active] = eigvecs[:, active] @ (
            rotation.T / np.linalg.norm(rotation, axis=1)
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


def _deflate_eigenpairs(
    eigvals: np.ndarray, eigvecs: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return the indices of eigenpairs to update: those with a non-negligible projection, one per distinct eigenvalue.

    For a repeated eigenvalue, an in-place Householder reflection of the eigenspace basis concentrates the whole
    projection on the last eigenvector.
    """
    tolerance = 8 * _EPSILON
    significant = np.flatnonzero(
        np.abs(projection) * np.linalg.norm(projection) > tolerance
    )
    bounds = np.flatnonzero(
        np.diff(eigvals[significant], prepend=-np.inf, append=np.inf) > tolerance
    )
    for i in np.flatnonzero(np.diff(bounds) > 1):
        cluster = significant[bounds[i] : bounds[i + 1]]
        reflector = projection[cluster]
        signed_norm = math.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] += signed_norm
        eigvecs[:, cluster] -= np.outer(
            eigvecs[:, cluster] @ reflector, 2 * reflector / (reflector @ reflector)
        )
        projection[cluster[-1]] = -signed_norm
    return significant[bounds[1:] - 1]


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of ``1 + sum(weights / (poles - x))`` and the matrix ``gaps[i, j] = poles[j] - roots[i]``.

    There is one root after each pole. Each is stored as an offset from the nearer of its two adjacent poles to
    preserve precision in the gaps. Each iteration fits an approximation with only those two poles, and falls back
    to bisection if the step leaves the bracket.
    """
    indices = np.arange(len(poles))
    half_widths = np.append(np.diff(poles) / 2, weights.sum())
    in_upper_half = (
        1 + (weights / (poles - poles[:, None] - half_widths[:, None])).sum(axis=1) < 0
    )
    in_upper_half[-1] = False
    origins = poles[indices + in_upper_half]
    shifted_poles = poles - origins[:, None]
    is_below = indices <= indices[:, None]
    offsets = np.where(in_upper_half, -half_widths, half_widths)
    low = np.minimum(offsets, 0)
    high = np.maximum(offsets, 0)

    for _ in range(_MAX_ROOT_STEPS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        unconverged = np.abs(residual) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        unconverged &= high - low > 4 * _EPSILON * np.abs(offsets)
        if not unconverged.any():
            return origins + offsets, gaps
        slopes = terms / gaps
        below = gaps.diagonal()
        above = np.append(gaps.diagonal(1), 2 * half_widths[-1])
        step = _two_pole_step(
            residual,
            below,
            above,
            (slopes * is_below).sum(axis=1),
            (slopes * ~is_below).sum(axis=1),
        )
        trial = offsets + step
        offsets = np.where(
            unconverged,
            np.where((trial > low) & (trial < high), trial, (low + high) / 2),
            offsets,
        )
    raise ArithmeticError("The secular equation did not converge.")


def _two_pole_step(
    residual: np.ndarray,
    gap_below: np.ndarray,
    gap_above: np.ndarray,
    slope_below: np.ndarray,
    slope_above: np.ndarray,
) -> np.ndarray:
    """Solve the quadratic matching the given residual and slopes for its root between the two poles (Li, 1993)."""
    quadratic = residual - gap_below * slope_below - gap_above * slope_above
    linear = (gap_below + gap_above) * residual - gap_below * gap_above * (
        slope_below + slope_above
    )
    constant = gap_below * gap_above * residual
    sqrt_disc = np.sqrt(np.abs(linear * linear - 4 * quadratic * constant))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear > 0,
            2 * constant / (linear + sqrt_disc),
            (linear - sqrt_disc) / (2 * quadratic),
        )
