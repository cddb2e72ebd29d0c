"""Connected components within one block."""

from __future__ import annotations

import numpy as np

from ballspark.kernels.boxes import KDTree, aggregate_bottom_up

INITIAL_BATCH_SIZE = 32


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of ``a[i]`` and ``b[i]`` in place. ``roots`` labels each component by its lowest index."""
    while True:
        a, b = roots[a], roots[b]
        disjoint = a != b
        if not disjoint.any():
            return
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components_within(coords: np.ndarray, sq_radius: float) -> np.ndarray:
    """Label each point with the lowest index in its component, linking points within squared distance ``sq_radius``.

    Points are queried in batches of increasing size and skip tree nodes that are already entirely in their
    component, so a dense region is resolved by a few of its points instead of by comparing all pairs.
    """
    tree = KDTree(coords)
    roots = np.arange(coords.shape[1])
    pending = np.random.default_rng(0).permutation(len(roots))
    batch_size = INITIAL_BATCH_SIZE
    while len(pending):
        _union_batch_neighbors(tree, coords, pending[:batch_size], sq_radius, roots)
        pending = pending[batch_size:]
        batch_size = 3 * batch_size
    return roots


def _union_batch_neighbors(
    tree: KDTree,
    coords: np.ndarray,
    batch: np.ndarray,
    sq_radius: float,
    roots: np.ndarray,
) -> None:
    leaf_roots = roots[tree.positions]
    min_roots = aggregate_bottom_up(leaf_roots.min(axis=1), np.minimum)
    max_roots = aggregate_bottom_up(leaf_roots.max(axis=1), np.maximum)
    common_roots = np.where(min_roots == max_roots, min_roots, -1)
    queries = coords[:, batch]
    query_roots = roots[batch]

    def should_visit(query, node, min_sq_dist, max_sq_dist):
        return (min_sq_dist <= sq_radius) & (common_roots[node] != query_roots[query])

    edges, n_buffered = [], 0
    for query, leaf in tree.boxes.walk(queries, should_visit):
        src_roots = roots[batch[query]]
        dst_roots = roots[tree.positions[leaf]]
        pair, slot = np.nonzero(
            (tree.leaf_squares(queries, query, leaf) <= sq_radius)
            & (dst_roots != src_roots[:, None])
        )
        edges.append(np.stack([src_roots[pair], dst_roots[pair, slot]]))
        n_buffered += len(pair)
        if n_buffered > len(roots):
            union_components(roots, *np.hstack(edges))
            edges, n_buffered = [], 0
    if edges:
        union_components(roots, *np.hstack(edges))
