"""Test bounds-pruned nearest-centroid search and k-means against a brute-force reference."""

import math
import random
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderbook.llm import shallot
from orderbook.llm.clustering import (
    DEFAULT_KMEANS,
    KMeans,
    assign_vectors,
    cluster_vectors,
    with_inertia,
)
from orderbook.llm.shallot import MAX_DISTANCE, DistanceBounds, Centroids, reassign
from tests.compare import nulls_first, rows
from tests.llm.samples import with_clashing_columns


def reference_distances(point, centroids):
    return [
        min(
            sum((a - b) ** 2 for a, b in zip(point, centroid, strict=True)),
            MAX_DISTANCE,
        )
        for centroid in centroids
    ]


def reference_k_means(vectors, options=DEFAULT_KMEANS):
    def find_nearest(point):
        return min(
            (distance, cluster)
            for cluster, distance in enumerate(reference_distances(point, centroids))
        )[::-1]

    def seeded_sort_key(row):
        return (
            row[0] is None,
            sha256(f"{options.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    points = [
        (vec_id, [math.floor(options.scale * x) for x in vector])
        for vec_id, vector in vectors
    ]
    centroids = [
        point for _, point in sorted(points, key=seeded_sort_key)[: options.n_clusters]
    ]
    for _ in range(options.n_rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[find_nearest(point)[0]].append(point)
        centroids = [
            [sum(xs) // len(members) for xs in zip(*members)] or old
            for members, old in zip(clusters, centroids)
        ]
    return (
        sorted(
            ((vec_id, *find_nearest(point)) for vec_id, point in points),
            key=nulls_first,
        ),
        centroids,
    )


def embeddings(spark, vectors):
    return spark.createDataFrame(
        vectors, "vec_id long, embedding array<double>"
    ).coalesce(3)


def make_initial_bounds(n_points, n_centroids):
    return DistanceBounds(
        *(np.full(n_points, value) for value in (0, int(n_centroids > 1), np.inf, 0.0))
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 9),
    st.integers(1, 3),
    st.sampled_from([1, 10**8, 10**9, 4 * 10**17]),
)
def test_reassign_is_exact_with_ties_and_moving_centroids(
    seed, n_centroids, dimensions, spacing
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-8, 9, (n, dimensions)) * spacing for n in (40, n_centroids)
    )
    bounds = make_initial_bounds(len(points), n_centroids)
    for _ in range(5):
        centroids, previous = (
            centroids + rng.choice([-2, -1, 0, 0, 0, 0, 1], centroids.shape) * spacing,
            centroids,
        )
        bounds = reassign(points, bounds, Centroids(centroids, previous))
        for point, cluster, _, upper, lower in zip(
            points.tolist(), *bounds, strict=True
        ):
            distances = reference_distances(point, centroids.tolist())
            assert cluster == distances.index(min(distances))
            assert upper >= math.sqrt(distances.pop(cluster)) and lower <= math.sqrt(
                min(distances, default=math.inf)
            )


def test_search_radius_and_bounds_prune_most_distance_computations(monkeypatch):
    rng, batch_sizes = np.random.default_rng(0), []
    centres = rng.integers(-5000, 5000, (100, 2))
    points = np.repeat(centres, 20, axis=0) + rng.integers(-50, 50, (2000, 2))
    initial = Centroids(centres, centres)
    moved = Centroids(centres + rng.integers(-3, 4, centres.shape), centres)
    distance_fn = shallot.squared_distances
    monkeypatch.setattr(
        shallot,
        "squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or distance_fn(a, b),
    )
    bounds = reassign(points, make_initial_bounds(len(points), len(centres)), initial)
    n_first_pass = sum(batch_sizes)
    reassign(points, bounds, moved)
    assert n_first_pass < 0.6 * len(points) * len(centres) and sum(
        batch_sizes
    ) - n_first_pass < 0.1 * len(points)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_reference_with_ties_and_skew(spark):
    rng = random.Random(0)
    options = KMeans(n_clusters=12, n_rounds=3, dimensions=3, scale=4)
    vectors = list(
        enumerate(
            [[rng.uniform(-2, 2) for _ in range(3)] for _ in range(400)]
            + [[9.0, 9.0, -9.0]] * 200
        )
    )
    assignments, centroids = cluster_vectors(embeddings(spark, vectors), options)
    assert (rows(assignments), centroids.tolist()) == reference_k_means(
        vectors, options
    )
    assert len(set(rows(assignments, "cluster"))) < len(centroids)


def test_warm_start_matches_uninterrupted_run(spark):
    rng = random.Random(1)
    options = KMeans(n_clusters=6, n_rounds=1, dimensions=2)
    vectors = list(enumerate([rng.random(), rng.random()] for _ in range(200)))
    initial_centroids = np.array(reference_k_means(vectors, options)[1])
    assignments, centroids = cluster_vectors(
        embeddings(spark, vectors), options, start=initial_centroids
    )
    assert centroids.tolist() != initial_centroids.tolist()
    assert (rows(assignments), centroids.tolist()) == reference_k_means(
        vectors, replace(options, n_rounds=2)
    )


def test_assigns_new_vectors_to_nearest_centroid(spark):
    centroids = np.array([[4, 0], [0, 0]])
    options = KMeans(dimensions=2, scale=1)
    vectors = embeddings(
        spark,
        [
            (None, [5.0, 0.0]),
            (1, [2.0, 1.0]),
            (2, [0.5, -0.5]),
            (2, [0.5, -0.5]),
            (3, None),
        ],
    )
    assignments = assign_vectors(with_clashing_columns(vectors), centroids, options)
    assert rows(assignments) == [(None, 0, 1), (1, 0, 5), (2, 1, 1), (2, 1, 1)]
    assert rows(assign_vectors(vectors.limit(0), centroids, options)) == []


@pytest.mark.parametrize(
    ("shape", "kind"),
    [((0, 64), int), ((41, 64), int), ((2, 3), int), ((2, 64), float)],
)
def test_rejects_centroids_with_invalid_shape_or_dtype(spark, shape, kind):
    with pytest.raises(ValueError, match="centroids must be"):
        assign_vectors(embeddings(spark, []), np.zeros(shape, kind))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid = [
        (None, [1.0, 2.0]),
        (1, [0.0, -0.001]),
        (1, [0.0, -0.001]),
        (2, [3.0, 1.0]),
        (2, [-3.0, 1.0]),
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    vectors = embeddings(spark, [*valid, *enumerate(invalid, 3)])
    options = KMeans(dimensions=2)
    assignments, centroids = cluster_vectors(with_clashing_columns(vectors), options)
    assert (rows(assignments), centroids.tolist()) == reference_k_means(valid, options)


def test_int64_overflow_is_clamped_or_null(spark):
    vectors = embeddings(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    assignments, centroids = cluster_vectors(
        vectors, KMeans(n_clusters=1, n_rounds=1, dimensions=1)
    )
    assert centroids.tolist() == [[(MAX_DISTANCE - 1) // 3]]
    assert rows(with_inertia(assignments)) == [
        (vec_id, 0, MAX_DISTANCE, None, None) for vec_id in (1, 2, 3)
    ]


def test_handles_empty_input(spark):
    assignments, centroids = cluster_vectors(embeddings(spark, []))
    assert with_inertia(assignments).collect() == [] and centroids.shape == (0, 64)


def test_rejects_too_many_centroids_to_broadcast():
    with pytest.raises(ValueError, match="too large to broadcast"):
        KMeans(n_clusters=10_000)
