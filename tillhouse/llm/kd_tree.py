"""A balanced kd-tree for incremental nearest-neighbour search over leaves or points."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree.

    Node `i` has children `2i + 1` and `2i + 2`. Points above its split value `cuts[i]` go right.
    """

    axes: list[int]
    cuts: list[float]

    @classmethod
    def fit(cls, points: np.ndarray, target_leaves: float) -> KdTree:
        """Build a tree by splitting each node at the median of its highest-variance axis.

        Splitting stops once the leaf count reaches `target_leaves` or half the number of points.
        """
        axes, split_values, level = [], [], [points]
        while len(level) < min(target_leaves, len(points) / 2):
            next_level = []
            for node_points in level:
                axis = int(node_points.var(axis=0).argmax())
                middle = len(node_points) // 2
                node_points = node_points[
                    np.argpartition(node_points[:, axis], middle - 1)
                ]
                axes.append(axis)
                split_values.append(float(node_points[middle - 1, axis]))
                next_level += [node_points[:middle], node_points[middle:]]
            level = next_level
        return cls(axes, split_values)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        axes = np.array(self.axes)
        split_values = np.array(self.cuts)
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), axes[nodes]] > split_values[nodes])
            )
        return nodes - len(self.axes)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield (squared distance from `query`, leaf index) for every leaf cell, nearest first."""
        coordinates = query.tolist()
        frontier = [(0.0, 0, {})]
        while frontier:
            sq_dist, node, axis_sq_dists = heapq.heappop(frontier)
            while node < len(self.axes):
                axis = self.axes[node]
                offset = coordinates[axis] - self.cuts[node]
                node, far_child = 2 * node + 1 + (offset > 0), 2 * node + 2 - (
                    offset > 0
                )
                far_sq_dist = sq_dist + (offset**2 - axis_sq_dists.get(axis, 0.0))
                heapq.heappush(
                    frontier,
                    (far_sq_dist, far_child, axis_sq_dists | {axis: offset**2}),
                )
            yield sq_dist, node - len(self.axes)


class PointIndex:
    """A nearest-neighbour index that groups points by kd-tree leaf."""

    def __init__(self, points: np.ndarray, leaf_points: int = 128):
        self._points = points
        self._tree = KdTree.fit(points, len(points) / leaf_points)
        leaves = self._tree.leaves_of(points)
        order = np.argsort(leaves, kind="stable")
        boundaries = np.searchsorted(
            leaves[order], np.arange(len(self._tree.axes)), "right"
        )
        self._rows = np.split(order, boundaries)

    def nearest_first(
        self, query: np.ndarray, max_sq_dist: float = math.inf
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, squared distances) up to `max_sq_dist`, nearest first.

        Leaves are scanned lazily.
        """
        leaves = takewhile(
            lambda leaf: leaf[0] <= max_sq_dist, self._tree.nearest_leaves(query)
        )
        rows = np.zeros(0, np.int64)
        sq_dists = np.zeros(0)
        pending, batch_size = [next(leaves)], 1
        while pending:
            pending += islice(leaves, batch_size)
            batch_rows = np.concatenate(
                [self._rows[leaf] for _, leaf in pending[:batch_size]]
            )
            pending, batch_size = pending[batch_size:], 4 * batch_size
            offsets = self._points.take(batch_rows, axis=0) - query
            rows = np.append(rows, batch_rows)
            sq_dists = np.append(sq_dists, np.einsum("ij,ij->i", offsets, offsets))
            # Emit a point only once no unvisited leaf can contain a closer one.
            is_ready = sq_dists <= (pending[0][0] if pending else max_sq_dist)
            order = np.argsort(sq_dists[is_ready])
            yield rows[is_ready][order], sq_dists[is_ready][order]
            rows = rows[~is_ready]
            sq_dists = sq_dists[~is_ready]
