"""Fitted decision trees stored as flat arrays for batch inference, one tree at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Rows per batch, small enough to fit in the CPU cache alongside one tree.
_CHUNK_SIZE = 2**12


@dataclass(frozen=True)
class FlatTree:
    """Decision tree with one array entry per node, root first.

    Rows at or below ``threshold`` go to the left child (``above - 1``), others to the right child (``above``).
    Leaves have a NaN threshold and point to themselves, so every traversal takes the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    above: np.ndarray
    depth: int

    @staticmethod
    def of(nodes: Sequence[tuple[int, float] | None]) -> "FlatTree":
        """Build a tree from nodes in preorder. Each node is a (feature, threshold) pair, or ``None`` for a leaf."""
        feature = np.zeros(len(nodes), np.int32)
        threshold = np.full(len(nodes), np.nan)
        right = np.arange(len(nodes), dtype=np.int32)
        stack = [(0, 0)]
        n_allocated = 1
        max_depth = 0
        for split in nodes:
            node, depth = stack.pop()
            if split:
                (feature[node], threshold[node]), right[node] = split, n_allocated + 1
                stack += [(n_allocated + 1, depth + 1), (n_allocated, depth + 1)]
                n_allocated = n_allocated + 2
                max_depth = max(max_depth, depth + 1)
        return FlatTree(feature, threshold, right, max_depth)

    def point_per_leaf(self, n_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf indices and a representative point for each: the upper bounds of its region."""
        points = np.full((len(self.above), n_features), np.inf)
        level = np.zeros(1, int)
        is_leaf = np.isnan(self.threshold)
        while len(level := level[~is_leaf[level]]):
            right = self.above[level]
            points[right] = points[right - 1] = points[level]
            np.minimum.at(
                points, (right - 1, self.feature[level]), self.threshold[level]
            )
            level = np.concatenate([right - 1, right])
        return np.flatnonzero(is_leaf), points[is_leaf]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point."""
        feature = self.feature.astype(np.intp)
        right = self.above.astype(np.intp)
        row_start = np.arange(len(points)) * points.shape[1]
        node = np.zeros(len(points), np.intp)
        for _ in range(self.depth):
            node = right.take(node) - (
                points.take(row_start + feature.take(node)) <= self.threshold.take(node)
            )
        return node


def predict_probabilities(
    trees: Sequence[FlatTree], votes: Sequence[np.ndarray], points: np.ndarray
) -> np.ndarray:
    """Return each point's class probabilities by soft voting. ``votes`` holds one (nodes, classes) array per tree."""
    batches = np.array_split(points, len(points) // _CHUNK_SIZE + 1)
    totals = np.concatenate(
        [
            sum(
                scores.take(tree.leaves(batch), axis=0)
                for tree, scores in zip(trees, votes)
            )
            for batch in batches
        ]
    )
    return totals / totals.sum(axis=1, keepdims=True)
