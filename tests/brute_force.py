"""Brute-force reference implementations in plain Python. Points are ``{point_id: coords}`` dicts."""

import itertools
import math
from collections import Counter

import numpy as np


def distance(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def nearest(coords, centers):
    """Return ``(distance, center_id)`` for the nearest center."""
    return min(
        (distance(coords, center), center_id) for center_id, center in centers.items()
    )


def assign_points(points, centers):
    """Assign each point to its nearest center and return ``(point_id, center_id, distance)`` rows, farthest first."""
    rows = [
        (point_id, *reversed(nearest(coords, centers)))
        for point_id, coords in points.items()
    ]
    return sorted(rows, key=lambda row: (-row[2], row[0]))


def objective(points, centers, z):
    inliers = assign_points(points, centers)[z:]
    return inliers[0][2] if inliers else 0.0


def optimal_objective(points, k, z):
    locations = sorted(set(points.values()))
    center_sets = itertools.combinations(locations, min(k, len(locations)))
    return min(
        objective(points, dict(enumerate(centers)), z) for centers in center_sets
    )


def points_within_radius(points, center, radius):
    return {
        point_id
        for point_id, coords in points.items()
        if distance(coords, center) <= radius
    }


def traversal(points, k, start_id=None):
    """Run farthest-first traversal and return ``(point_id, distance to earlier centers)`` rows in selection order."""
    selected = [(min(points) if start_id is None else start_id, None)]
    while len(selected) < k:
        point_id, _, dist = assign_points(
            points, {center_id: points[center_id] for center_id, _ in selected}
        )[0]
        if dist == 0:
            break
        selected.append((point_id, dist))
    return selected


def build_coreset(points, size, weights=None, start_id=None):
    """Return a weighted coreset as ``(center_rank, point_id, weight, radius)`` rows."""
    center_ids = [center_id for center_id, _ in traversal(points, size, start_id)]
    cluster_weights, radii = Counter(), Counter()
    for point_id, rank, dist in assign_points(
        points, {rank: points[center_id] for rank, center_id in enumerate(center_ids)}
    ):
        cluster_weights[rank] += weights[point_id] if weights else 1.0
        radii[rank] = max(dist, radii[rank])
    return [
        (rank, center_id, cluster_weights[rank], radii[rank])
        for rank, center_id in enumerate(center_ids)
    ]


def greedy_cover(points, weights, k, radius, alpha=0):
    """Return one ``(center_rank, point_id, ball_weight, covered_weight, uncovered_weight)`` row per greedy step."""

    def sum_weights(point_ids):
        return sum(weights[point_id] for point_id in point_ids) + 0.0

    balls = {
        point_id: points_within_radius(points, coords, (1 + 2 * alpha) * radius)
        for point_id, coords in points.items()
    }
    uncovered, steps = set(points), []
    while len(steps) < k and sum_weights(uncovered):
        best_id = min(
            points,
            key=lambda point_id: (-sum_weights(balls[point_id] & uncovered), point_id),
        )
        covered = (
            points_within_radius(points, points[best_id], (3 + 4 * alpha) * radius)
            & uncovered
        )
        steps.append(
            (
                len(steps),
                best_id,
                sum_weights(balls[best_id] & uncovered),
                sum_weights(covered),
                sum_weights(uncovered - covered),
            )
        )
        uncovered -= covered
    return steps


def initial_radius_guess(points, k, z):
    ordered_coords = [points[point_id] for point_id in sorted(points)]
    for candidates in (ordered_coords, list(dict.fromkeys(ordered_coords))):
        distances = {
            distance(a, b)
            for a, b in itertools.combinations(candidates[: k + z + 1], 2)
        } - {0.0}
        if distances:
            return min(distances) / 2
    return 0.0


def solve_k_center(points, weights, k, z, alpha=0):
    """Return one ``(center_rank, point_id, initial_radius, final_radius, guesses, uncovered_weight)`` row per center."""
    initial_radius = initial_radius_guess(points, k, z)
    for doublings in itertools.count():
        radius = initial_radius * 2**doublings
        steps = greedy_cover(points, weights, k, radius, alpha)
        if not steps or steps[-1][-1] <= z:
            return [
                (rank, point_id, initial_radius, radius, doublings + 1, steps[-1][-1])
                for rank, point_id, *_ in steps
            ]


def solve_two_round(points, k, z, num_shards, start_ids=None):
    shards = [
        {i: coords for i, coords in points.items() if i % num_shards == shard_id}
        for shard_id in range(num_shards)
    ]
    coreset_rows = [
        row
        for shard_id, shard in enumerate(shards)
        if shard
        for row in build_coreset(
            shard, k + z + 1, None, start_ids and start_ids[shard_id]
        )
    ]
    coreset_points = {index: points[row[1]] for index, row in enumerate(coreset_rows)}
    solution = solve_k_center(
        coreset_points, [row[2] for row in coreset_rows], k, z, alpha=2
    )
    return [(rank, coreset_rows[index][1], *stats) for rank, index, *stats in solution]


def components(points, radius):
    """Return the connected components of the radius graph as ``(point_id, component_id, component_size)`` rows."""
    rows, unvisited = [], set(points)
    while unvisited:
        members, frontier = set(), {min(unvisited)}
        while frontier:
            members |= frontier
            frontier = (
                set().union(
                    *(
                        points_within_radius(points, points[point_id], radius)
                        for point_id in frontier
                    )
                )
                - members
            )
        rows += [(point_id, min(members), len(members)) for point_id in members]
        unvisited -= members
    return rows


def silhouette_scores(coords, labels):
    """Compute each point's silhouette score from arrays with one row per point."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(coords))
    for i, label in enumerate(labels):
        if sizes[label] > 1 and len(sizes) > 1:
            distance_sums = np.bincount(
                labels, np.linalg.norm(coords - coords[i], axis=1)
            )
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[i] = (b - a) / max(a, b)
    return scores
