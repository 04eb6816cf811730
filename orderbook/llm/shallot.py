"""Nearest-centroid search with the Shallot algorithm (Borgelt, "Even faster exact k-means clustering", 2020).

Each point stores its two nearest centroids, an upper bound on the distance to the nearest and a lower
bound on the distance to all others. While the upper bound is below the lower bound, no distances are
computed. Otherwise the search starts at the closer of the two centroids and visits its neighbours in
order of distance. The search radius covers the two nearest centroids and shrinks as closer ones are found.

Bounds are doubles, always rounded outwards, and are used only for pruning. The remaining candidates
are compared by exact integer distances, so the result matches a brute-force search.
"""

from typing import NamedTuple

import numpy as np

# Squared distances that overflow int64 are clamped to this value, which preserves the triangle inequality.
MAX_DISTANCE = 2**63 - 1
# Safety margin well above the relative rounding error of a few double-precision operations.
TOLERANCE_FACTOR = 1 + 1e-12


class DistanceBounds(NamedTuple):
    """Per-point state: the two nearest centroids and the upper and lower distance bounds."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


class Centroids:
    """Integer centroids, with their neighbours sorted by distance and their shifts from ``previous_points``."""

    def __init__(self, points: np.ndarray, previous_points: np.ndarray) -> None:
        self.points = points
        pairwise_distances = np.sqrt(
            [squared_distances(points, point) for point in points]
        )
        # Sort each centroid last in its own neighbour list, outside any search radius.
        np.fill_diagonal(pairwise_distances, np.inf)
        self.neighbours = np.argsort(pairwise_distances, axis=1).astype(np.int32)
        self.gaps = np.take_along_axis(pairwise_distances, self.neighbours, axis=1)
        self.shifts = np.sqrt(squared_distances(points, previous_points))
        second_largest, largest = np.sort([0, *self.shifts])[-2:]
        self.shifts_of_others = np.where(
            self.shifts == largest, second_largest, largest
        )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared distances between int64 vectors, broadcasting ``others`` if it is a single vector."""
    diffs = points - others
    exact = np.einsum("ij,ij->i", diffs, diffs)
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0)))
        for array in (points, others)
    )
    if (2 * max_abs) ** 2 * points.shape[1] <= MAX_DISTANCE:
        return exact
    approx = np.square(points.astype(float) - others).sum(axis=1)
    return np.where((exact < 0) | (approx > 1.5 * MAX_DISTANCE), MAX_DISTANCE, exact)


def reassign(
    points: np.ndarray, bounds: DistanceBounds, centroids: Centroids
) -> DistanceBounds:
    """Update assignments and bounds after the centroids move. Ties go to the lowest centroid index."""
    cluster = bounds.cluster.copy()
    second = bounds.second.copy()
    upper = (bounds.upper + centroids.shifts[cluster]) * TOLERANCE_FACTOR
    lower = (
        bounds.lower / TOLERANCE_FACTOR
        - centroids.shifts_of_others[cluster] * TOLERANCE_FACTOR
    )
    prune_threshold = np.maximum(
        lower, centroids.gaps[cluster, 0] / 2 / TOLERANCE_FACTOR
    )

    unresolved = np.flatnonzero(upper >= prune_threshold)
    assigned_distances = squared_distances(
        points[unresolved], centroids.points[cluster[unresolved]]
    )
    upper[unresolved] = np.sqrt(assigned_distances) * TOLERANCE_FACTOR
    needs_search = upper[unresolved] >= prune_threshold[unresolved]
    unresolved = unresolved[needs_search]
    nearest, distances = _find_two_nearest(
        points[unresolved],
        cluster[unresolved],
        assigned_distances[needs_search],
        second[unresolved],
        centroids,
    )
    cluster[unresolved], second[unresolved] = nearest.T
    upper[unresolved], lower[unresolved] = np.sqrt(distances.T) * [
        [TOLERANCE_FACTOR],
        [1 / TOLERANCE_FACTOR],
    ]
    return DistanceBounds(cluster, second, upper, lower)


def _find_two_nearest(
    points: np.ndarray,
    cluster: np.ndarray,
    assigned_distances: np.ndarray,
    second: np.ndarray,
    centroids: Centroids,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's two nearest centroids and its squared distances to them."""
    nearest, distances = _select_top_two(
        [cluster, second],
        [assigned_distances, squared_distances(points, centroids.points[second])],
    )
    (centre, visited), centre_distances = nearest.T.copy(), np.sqrt(distances[:, 0])
    active = np.arange(len(points))
    for rank in range(len(centroids.points)):
        radius = (
            centre_distances[active] + np.sqrt(distances[active, 1])
        ) * TOLERANCE_FACTOR
        active = active[centroids.gaps[centre[active], rank] <= radius]
        if not len(active):
            break
        rows = active[centroids.neighbours[centre[active], rank] != visited[active]]
        neighbour = centroids.neighbours[centre[rows], rank]
        distance = squared_distances(points[rows], centroids.points[neighbour])
        is_candidate = distance <= distances[rows, 1]
        rows = rows[is_candidate]
        nearest[rows], distances[rows] = _select_top_two(
            [nearest[rows], neighbour[is_candidate]],
            [distances[rows], distance[is_candidate]],
        )
    return nearest, distances


def _select_top_two(
    centroid_ids: list[np.ndarray], distances: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    centroid_ids = np.column_stack(centroid_ids)
    distances = np.column_stack(distances)
    top_two = np.lexsort([centroid_ids, distances])[:, :2]
    return np.take_along_axis(centroid_ids, top_two, axis=1), np.take_along_axis(
        distances, top_two, axis=1
    )
