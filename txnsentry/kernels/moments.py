"""Mergeable moments of every pair of columns in a block of rows (Chan, Golub and LeVeque, 1979)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PairMoments:
    """Pairwise column statistics, stored as square matrices.

    Entry ``[a, b]`` describes column ``a`` over the rows where both ``a`` and ``b`` are finite.
    ``squares`` and ``products`` are mean-centred sums of squares and cross-products.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(block: np.ndarray) -> "PairMoments":
        """Compute the moments of a block with one row per transaction, treating NaN as missing."""
        finite = np.isfinite(block)
        origin = np.array(
            [_centering_offset(values[mask]) for values, mask in zip(block.T, finite.T)]
        )
        centred = np.where(finite, block - origin, 0.0)
        present = finite.astype(float)
        n, sums = present.T @ present, centred.T @ present
        mean = sums / np.maximum(n, 1)
        return PairMoments(
            n=n,
            mean=mean + origin[:, None],
            squares=(centred * centred).T @ present - sums * mean,
            products=centred.T @ centred - sums * mean.T,
            low=_pairwise_min(block, finite),
            high=-_pairwise_min(-block, finite),
        )

    def merge(self, other: "PairMoments") -> "PairMoments":
        """Return the combined moments of both blocks."""
        n = self.n + other.n
        weight = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return PairMoments(
            n=n,
            mean=self.mean + delta * weight,
            squares=self.squares + other.squares + self.n * weight * delta * delta,
            products=self.products + other.products + self.n * weight * delta * delta.T,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
        )


def _centering_offset(values: np.ndarray) -> float:
    """Return an approximate median to subtract from the values, keeping sums small for numerical stability."""
    return float(np.median(values[:: len(values) // 100 + 1])) if len(values) else 0.0


def _pairwise_min(block: np.ndarray, finite: np.ndarray) -> np.ndarray:
    """Compute pairwise minima. Complete rows apply to all pairs, so only the few incomplete rows need per-pair work."""
    is_complete = finite.all(axis=1)
    incomplete_rows = np.where(finite[~is_complete], block[~is_complete], np.inf)
    masks = finite[~is_complete]
    incomplete_min = np.column_stack(
        [incomplete_rows[mask].min(axis=0, initial=np.inf) for mask in masks.T]
    )
    return np.minimum(
        block.min(axis=0, initial=np.inf, where=is_complete[:, None])[:, None],
        incomplete_min,
    )
