"""Bounding-box trees and k-d trees, which let a block of queries prune or aggregate whole subtrees.

Nodes are numbered as in a binary heap: the root is 1 and the children of node i are 2i and 2i+1.
The same structure routes queries to the tiles of a spatial join and searches within a tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from ballspark.kernels.distances import squared_box_distances, squared_distances

LEAF_SIZE = 16
MAX_FRONTIER_PAIRS = 8192

# Takes (query, node) pairs with their min and max squared distances; returns a mask of the pairs to expand.
NodeVisitor = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def aggregate_bottom_up(leaf_values: np.ndarray, combine: Callable) -> np.ndarray:
    """Aggregate per-leaf values along the last axis into per-node values, in heap order."""
    levels = [leaf_values]
    while levels[0].shape[-1] > 1:
        levels.insert(0, combine(levels[0][..., ::2], levels[0][..., 1::2]))
    return np.concatenate([levels[0], *levels], axis=-1)


class BoundingBoxTree:
    """A complete binary tree of bounding boxes. The number of leaves must be a power of two."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.leaves = low.shape[1]
        self.low = aggregate_bottom_up(low, np.minimum)
        self.high = aggregate_bottom_up(high, np.maximum)

    def walk(
        self, queries: np.ndarray, visit: NodeVisitor
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree, yielding bounded batches of the (query, leaf) pairs that ``visit`` does not prune."""
        queries, query_indices = np.ascontiguousarray(queries), np.arange(
            queries.shape[1]
        )
        frontier = [(query_indices, np.ones_like(query_indices))]
        while frontier:
            query, node = frontier.pop()
            if len(query) > MAX_FRONTIER_PAIRS:
                frontier += zip(
                    np.array_split(query, 2), np.array_split(node, 2), strict=True
                )
                continue
            min_sq_dist, max_sq_dist = squared_box_distances(
                queries.take(query, 1), self.low.take(node, 1), self.high.take(node, 1)
            )
            should_expand = visit(query, node, min_sq_dist, max_sq_dist)
            query = query[should_expand]
            node = node[should_expand]
            if len(node) and node[0] >= self.leaves:
                yield query, node - self.leaves
            elif len(node):
                frontier.append((query.repeat(2), (2 * node[:, None] + (0, 1)).ravel()))

    def cut_leaves(
        self,
        queries: np.ndarray,
        sq_radii: np.ndarray,
        leaf_sums: np.ndarray,
        sums: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaves that partially overlap each query's ball; add fully contained ones to ``sums`` in place."""
        node_sums = aggregate_bottom_up(leaf_sums, np.add)

        def visit(query, node, min_sq_dist, max_sq_dist):
            inside = max_sq_dist <= sq_radii[query]
            if inside.any():
                for total, values in zip(
                    sums, node_sums.take(node[inside], 1), strict=True
                ):
                    np.add.at(total, query[inside], values)
            return (min_sq_dist <= sq_radii[query]) & ~inside

        return self.walk(queries, visit)


@dataclass(frozen=True)
class NodeSplits:
    """The split axis and split value of each internal node."""

    axis: np.ndarray
    value: np.ndarray

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each query."""
        num_leaves = len(self.axis)
        query_indices = np.arange(queries.shape[1])
        node = np.ones_like(query_indices)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                queries[self.axis[node], query_indices] >= self.value[node]
            )
        return node - num_leaves

    def clearance(
        self, queries: np.ndarray, margins: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the squared distance from each query to the nearest boundary of its leaf, expanded by ``margins``.

        This is a lower bound on the squared distance to any point outside the expanded leaf.
        """
        query_indices = np.arange(queries.shape[1])
        min_sq_dist = np.full(queries.shape[1], np.inf)
        node = np.ones_like(query_indices)
        margins = np.broadcast_to(margins, len(self.axis))
        for _ in range(len(self.axis).bit_length() - 1):
            coord = queries[self.axis[node], query_indices]
            split = self.value[node]
            boundary = np.where(
                coord >= split, split - margins[node], split + margins[node]
            )
            node = 2 * node + (coord >= split)
            min_sq_dist = np.minimum(min_sq_dist, np.square(coord - boundary))
        return min_sq_dist

    def margins(self, sample: np.ndarray, num_points: int) -> np.ndarray:
        """Estimate a margin per split covering about one layer of points, given a ``sample`` of all ``num_points``."""
        sample_indices = np.arange(sample.shape[1])
        margins = np.zeros(len(self.axis))
        node = np.ones_like(sample_indices)
        for level in range(len(self.axis).bit_length() - 1):
            offset = sample[self.axis[node], sample_indices] - self.value[node]
            sorted_dists = np.abs(offset)[np.lexsort((np.abs(offset), node))]
            nodes, sizes = np.unique(node, return_counts=True)
            # A cube of n points has n ** (1 / dimension) layers, two of which are adjacent to the split plane.
            num_adjacent = np.ceil(
                2 * sizes / (num_points / 2**level) ** (1 / len(sample))
            ).astype(np.int64)
            margins[nodes] = sorted_dists[
                sizes.cumsum() - sizes + np.minimum(num_adjacent, sizes - 1)
            ]
            node = 2 * node + (offset >= 0)
        return margins

    def leaves_holding(
        self, points: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) containment pairs, with leaves expanded by ``margins`` so that they overlap."""
        point = np.arange(points.shape[1])
        node = np.ones_like(point)
        for _ in range(len(self.axis).bit_length() - 1):
            coord = points[self.axis[node], point]
            split = self.value[node]
            child = 2 * node + (coord >= split)
            in_margin = np.where(
                coord >= split,
                coord < split + margins[node],
                coord > split - margins[node],
            )
            point = np.concatenate([point, point[in_margin]])
            node = np.concatenate([child, child[in_margin] ^ 1])
        return point, node - len(self.axis)

    def leaves_near(
        self, queries: np.ndarray, node: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) pairs under each query's ``node``, taking both sides of splits within ``sq_radii``."""
        num_leaves = len(self.axis)
        query = np.arange(len(node))
        while len(node) and node[0] < num_leaves:
            offset = queries[self.axis[node], query] - self.value[node]
            child = 2 * node + (offset >= 0)
            crosses = np.square(offset) <= sq_radii[query]
            query = np.concatenate([query, query[crosses]])
            node = np.concatenate([child, child[crosses] ^ 1])
        return query, node - num_leaves

    def extended(self, axis: np.ndarray, value: np.ndarray) -> NodeSplits:
        """Return these splits with a subtree attached at each leaf. Subtrees have equal depth and take one row each."""
        levels = [
            slice(1 << level, 2 << level)
            for level in range(axis.shape[1].bit_length() - 1)
        ]

        def append_levels(parent: np.ndarray, subtrees: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [parent, *(subtrees[:, level].ravel() for level in levels)]
            )

        return NodeSplits(
            append_levels(self.axis, axis), append_levels(self.value, value)
        )


class KDTree:
    """A k-d tree that recursively splits points at the median of their widest axis.

    Leaves are padded to equal size with duplicate points; the ``real`` mask marks the originals.
    """

    def __init__(self, axes: np.ndarray, depth: int | None = None):
        num_points = axes.shape[1]
        depth = ((num_points - 1) // LEAF_SIZE).bit_length() if depth is None else depth
        num_leaves = 1 << depth
        self.splits = NodeSplits(
            np.zeros(num_leaves, dtype=np.int64), np.zeros(num_leaves)
        )
        indices = np.arange(-(-num_points // num_leaves) * num_leaves)
        padded = axes.take(indices % num_points, 1)
        for level in range(depth):
            indices = self._split(padded, indices.reshape(1 << level, -1))
        indices = indices.reshape(num_leaves, -1)
        self.real = indices < num_points
        self.positions = indices % num_points
        self.points = padded.take(indices, 1)
        self.boxes = BoundingBoxTree(self.points.min(axis=2), self.points.max(axis=2))

    def _split(self, padded: np.ndarray, indices: np.ndarray) -> np.ndarray:
        num_nodes, node_size = indices.shape
        # Use a trimmed range so that a few outliers cannot determine the split axis.
        sample = np.sort(padded.take(indices[:, :: max(1, node_size // 16)], 1), axis=2)
        trim = sample.shape[2] // 8
        axis = (sample[:, :, -1 - trim] - sample[:, :, trim]).argmax(axis=0)
        order = padded[axis[:, None], indices].argpartition(node_size // 2, axis=1)
        indices = np.take_along_axis(indices, order, axis=1)
        self.splits.axis[num_nodes : 2 * num_nodes] = axis
        self.splits.value[num_nodes : 2 * num_nodes] = padded[
            axis, indices[:, node_size // 2]
        ]
        return indices

    def leaf_squares(
        self, queries: np.ndarray, query: np.ndarray, leaf: np.ndarray
    ) -> np.ndarray:
        """Return the squared distances from the query to the leaf's points for each (query, leaf) pair."""
        return squared_distances(
            self.points.take(leaf, 1), queries.take(query, 1)[:, :, None]
        )

    def home_squares(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, their containing leaves and the squared distances to those leaves' points."""
        for start in range(0, queries.shape[1], MAX_FRONTIER_PAIRS):
            query = np.arange(start, min(start + MAX_FRONTIER_PAIRS, queries.shape[1]))
            leaf = self.splits.leaf_of(queries[:, query])
            yield query, leaf, self.leaf_squares(queries, query, leaf)

    def nearest(
        self,
        queries: np.ndarray,
        elsewhere: bool = False,
        bound: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest neighbor, breaking ties by lowest index.

        Only points within the squared distance ``bound`` are considered, and ``elsewhere`` also excludes
        points at distance zero. A query with no match gets index -1.
        """
        lower_bound = 0.0 if elsewhere else -1.0
        bound = np.full(queries.shape[1], bound, dtype=np.float64)
        for query, _, sq_dists in self.home_squares(queries):
            bound[query] = np.minimum(
                bound[query],
                sq_dists.min(1, where=sq_dists > lower_bound, initial=np.inf),
            )

        def visit(query, node, min_sq_dist, max_sq_dist):
            has_candidates = max_sq_dist > lower_bound
            np.minimum.at(bound, query[has_candidates], max_sq_dist[has_candidates])
            return has_candidates & (min_sq_dist <= bound[query])

        sentinel = self.positions.size
        best_sq_dist = np.full(len(bound), np.inf)
        best_index = np.full(len(bound), sentinel)
        for query, leaf in self.boxes.walk(queries, visit):
            sq_dists = self.leaf_squares(queries, query, leaf)
            pair, slot = np.nonzero(
                (sq_dists > lower_bound) & (sq_dists <= bound[query, None])
            )
            query, candidate_sq_dist, candidate_index = (
                query[pair],
                sq_dists[pair, slot],
                self.positions[leaf[pair], slot],
            )
            best_index[query[candidate_sq_dist < best_sq_dist[query]]] = sentinel
            np.minimum.at(best_sq_dist, query, candidate_sq_dist)
            is_best = candidate_sq_dist == best_sq_dist[query]
            np.minimum.at(best_index, query[is_best], candidate_index[is_best])
            bound[query] = best_sq_dist[query]
        return np.where(best_index < sentinel, best_index, -1), best_sq_dist
