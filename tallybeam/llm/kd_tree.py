"""A kd-tree with incremental radius search for batches of query points."""

from __future__ import annotations

import numpy as np

# Expand this many levels per step, since a vectorised operation costs about the same for 16 bounding boxes as for two.
_LEVELS_PER_STEP = 4


class KdTree:
    """A complete binary tree in heap order: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    Each node splits at the median of its widest axis. Leaves are padded with duplicate points, marked with index -1.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 64) -> None:
        num_points, dimensions = points.shape
        self.depth = ((num_points - 1) // leaf_size).bit_length()
        self.first_leaf = 1 << self.depth
        order = np.arange(num_points + -num_points % self.first_leaf)
        self.low, self.high = np.zeros(
            (2, 2 * self.first_leaf, dimensions), points.dtype
        )
        for level in range(self.depth + 1):
            order = order.reshape(1 << level, -1)
            node_points = points[order % num_points]
            nodes = slice(1 << level, 2 << level)
            self.low[nodes], self.high[nodes] = node_points.min(
                axis=1
            ), node_points.max(axis=1)
            split_axes = (self.high[nodes] - self.low[nodes]).argmax(axis=1)
            coordinates = node_points[np.arange(len(node_points)), :, split_axes]
            order = np.take_along_axis(
                order, coordinates.argpartition(order.shape[1] // 2, axis=1), axis=1
            )
        self.leaf_points = points[order % num_points]
        self.leaf_numbers = np.where(order < num_points, order, -1)


class IncrementalSearch:
    """Incremental radius search around several centres at once.

    Each node is expanded, and each point returned, at most once. All distances are squared, with one row per centre.
    """

    def __init__(self, tree: KdTree, centres: np.ndarray) -> None:
        self._tree, self._centres = tree, centres
        self._steps = np.diff(
            [*range(0, tree.depth, _LEVELS_PER_STEP), tree.depth]
        ).tolist()
        # Each stage queues its unexpanded nodes with their distances. The last queue holds points not yet returned.
        self._nothing = np.zeros(0, int), np.zeros((len(centres), 0), centres.dtype)
        self._waiting = [(np.array([1]), np.zeros((len(centres), 1)))] + [
            self._nothing
        ] * (len(self._steps) + 1)

    @property
    def horizons(self) -> np.ndarray:
        """Upper bound on the squared distance from each centre to any point."""
        return np.square(
            np.maximum(
                self._centres - self._tree.low[1], self._tree.high[1] - self._centres
            )
        ).sum(axis=1)

    def advance(self, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of points within any centre's radius, excluding those already returned."""
        tree, centres = self._tree, self._centres
        nodes, _ = self._release(0, *self._nothing, radii)
        for stage, levels in enumerate(self._steps, 1):
            nodes = ((nodes[:, None] << levels) + np.arange(1 << levels)).ravel()
            offsets = (
                np.clip(centres[:, None], tree.low[nodes], tree.high[nodes])
                - centres[:, None]
            )
            nodes, _ = self._release(
                stage, nodes, np.einsum("cnd,cnd->cn", offsets, offsets), radii
            )
        indices = tree.leaf_numbers[nodes - tree.first_leaf]
        points = tree.leaf_points[nodes - tree.first_leaf][indices >= 0]
        distances = -2 * centres @ points.T
        distances += np.einsum("pd,pd->p", points, points)
        distances += np.square(centres).sum(axis=1, keepdims=True)
        return self._release(-1, indices[indices >= 0], distances, radii)

    def _release(
        self, stage: int, items: np.ndarray, distances: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add ``items`` to a stage's queue, then dequeue and return all entries within any centre's radius."""
        items, distances = map(np.hstack, zip(self._waiting[stage], (items, distances)))
        is_in_range = (distances <= radii[:, None]).any(axis=0)
        self._waiting[stage] = items[~is_in_range], distances.compress(
            ~is_in_range, axis=1
        )
        return items[is_in_range], distances.compress(is_in_range, axis=1)
