"""Exact k-means over embeddings, using integer arithmetic and the nearest-centroid search in ``shallot``.

Vectors are never shuffled. Each iteration checkpoints them with their distance bounds to shared storage,
so losing an executor recomputes only part of one iteration. Each task then emits one partial sum per
centroid. Integer sums are order-independent, so results do not depend on the partitioning.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
    try_sum,
)

from orderbook.llm.batches import ship_package
from orderbook.llm.corpus import constant_array
from orderbook.llm.shallot import (
    MAX_DISTANCE,
    DistanceBounds,
    Centroids,
    reassign,
    squared_distances,
)
from orderbook.sources.scratch import Staging, materialise

# Size limit for the centroids and their neighbour lists, which are broadcast to every worker.
MAX_BROADCAST_BYTES = 256 * 2**20


@dataclass(frozen=True)
class KMeans:
    """K-means settings. Each component ``x`` is quantised to the integer ``floor(scale * x)``.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    """

    n_clusters: int = 40
    n_rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    seed: int = 2

    def __post_init__(self) -> None:
        if min(self.n_clusters, self.dimensions, self.scale) < 1 or self.n_rounds < 0:
            raise ValueError(
                "clusters, dimensions and scale must be positive, and rounds cannot be negative"
            )
        if (
            self.n_clusters * (12 * self.n_clusters + 8 * self.dimensions)
            > MAX_BROADCAST_BYTES
        ):
            raise ValueError(
                f"{self.n_clusters} centroids with their neighbours are too large to broadcast"
            )


class Clustering(NamedTuple):
    """Cluster assignments (``vec_id``, ``cluster``, squared ``distance``) and centroids as rows of integers."""

    assignments: DataFrame
    centroids: np.ndarray


DEFAULT_KMEANS = KMeans()


def cluster_vectors(
    vectors_df: DataFrame,
    settings: KMeans = DEFAULT_KMEANS,
    start: np.ndarray | None = None,
) -> Clustering:
    """Cluster ``(vec_id, embedding)`` rows and assign them to the final centroids.

    Each iteration assigns vectors to the nearest centroid, breaking ties by lowest cluster id, and updates each
    centroid to the mean of its vectors, rounded down. Centroids of empty clusters are unchanged.
    Pass a previous run's centroids as ``start`` to warm-start from them and preserve cluster ids.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are dropped.
    Duplicate rows count separately and may each become an initial centroid. Null ids are selected
    last, and ties between equal ids are broken by vector. With fewer vectors than clusters there are fewer
    centroids, and empty input returns no rows. Components and distances saturate at the 64-bit
    limit. Other columns are ignored.
    """
    ship_package(vectors_df.sparkSession)
    points_df = _quantize_vectors(vectors_df, settings)
    centroids = prev_centroids = (
        _sample_initial_centroids(points_df, settings)
        if start is None
        else _validate_centroids(start, settings)
    )
    initial_bounds = DistanceBounds(
        cluster=0, second=int(len(centroids) > 1), upper=float("inf"), lower=0.0
    )
    state_df = points_df.withColumns(
        {name: lit(value) for name, value in initial_bounds._asdict().items()}
    )
    if not len(centroids):
        return Clustering(
            state_df.select("vec_id", "cluster", lit(0).cast("long").alias("distance")),
            centroids,
        )

    with ExitStack() as stack:
        for _ in range(settings.n_rounds):
            # Delete the previous iteration's files as soon as the new ones are written.
            with stack.pop_all():
                staging = stack.enter_context(Staging(vectors_df.sparkSession))
                state_df = staging.keep(
                    _reassign_clusters(state_df, Centroids(centroids, prev_centroids))
                )
            centroids, prev_centroids = (
                _update_centroids(state_df, centroids),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        assignments_df = _reassign_clusters(
            state_df, Centroids(centroids, prev_centroids), with_distance=True
        )
        return Clustering(
            materialise(assignments_df.select("vec_id", "cluster", "distance")),
            centroids,
        )


def assign_vectors(
    vectors_df: DataFrame, centroids: np.ndarray, settings: KMeans = DEFAULT_KMEANS
) -> DataFrame:
    """Assign new vectors, in one scan, to centroids fitted by ``cluster_vectors`` with the same settings.

    The output schema and the handling of invalid vectors, ties and empty input match ``cluster_vectors``.
    """
    return cluster_vectors(
        vectors_df, replace(settings, n_rounds=0), centroids
    ).assignments


def with_inertia(assignments_df: DataFrame) -> DataFrame:
    """Add the sum of squared distances per cluster (``cluster_inertia``) and overall (``inertia``).

    Sums that overflow 64 bits are null. Only one value per cluster is collected to the driver.
    """
    sums = dict(assignments_df.groupBy("cluster").agg(try_sum("distance")).collect())
    cluster_inertias = constant_array(
        (sums.get(cluster_id) for cluster_id in range(max(sums, default=0) + 1)), "long"
    )
    fits_int64 = None not in sums.values() and sum(sums.values()) <= MAX_DISTANCE
    total_inertia = lit(sum(sums.values()) if fits_int64 else None).cast("long")
    return assignments_df.withColumns(
        {"cluster_inertia": cluster_inertias[col("cluster")], "inertia": total_inertia}
    )


def _quantize_vectors(vectors_df: DataFrame, settings: KMeans) -> DataFrame:
    components = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this also filters out NaN.
    is_valid = (size(components) == settings.dimensions) & forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    point = transform(components, lambda x: floor(x * settings.scale))
    return vectors_df.filter(is_valid).select("vec_id", point.alias("point"))


def _sample_initial_centroids(points_df: DataFrame, settings: KMeans) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256)
    sampled_rows = points_df.orderBy(sort_key.asc_nulls_last(), "point").take(
        settings.n_clusters
    )
    return np.array([row.point for row in sampled_rows], np.int64).reshape(
        -1, settings.dimensions
    )


def _validate_centroids(centroids: np.ndarray, settings: KMeans) -> np.ndarray:
    """Validate the dtype and shape of supplied centroids against the settings, which limit the broadcast size."""
    n_clusters = settings.n_clusters
    dimensions = settings.dimensions
    if (
        centroids.dtype != np.int64
        or centroids.shape[1:] != (dimensions,)
        or not 1 <= len(centroids) <= n_clusters
    ):
        raise ValueError(
            f"centroids must be 1 to {n_clusters} rows of {dimensions} integers of 64 bits"
        )
    return centroids


def _reassign_clusters(
    state_df: DataFrame, centroids: Centroids, *, with_distance: bool = False
) -> DataFrame:
    centroids_bc = state_df.sparkSession.sparkContext.broadcast(centroids)

    def reassign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_point_matrix(batch)
            bounds = reassign(
                points,
                DistanceBounds(
                    *(batch[name].to_numpy() for name in DistanceBounds._fields)
                ),
                centroids_bc.value,
            )
            columns = {
                "vec_id": batch["vec_id"],
                "point": batch["point"],
                **bounds._asdict(),
            }
            if with_distance:
                columns["distance"] = squared_distances(
                    points, centroids_bc.value.points[bounds.cluster]
                )
            yield pa.record_batch(columns)

    template_df = (
        state_df.withColumn("distance", lit(0).cast("long"))
        if with_distance
        else state_df
    )
    return state_df.mapInArrow(reassign_batches, template_df.schema)


def _update_centroids(state_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute the centroids. An appended 1 counts vectors; 32-bit halves are summed separately to avoid overflow."""
    shape = len(centroids), centroids.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in batches:
            batch = batch.sort_by("cluster")
            cluster_ids, starts = np.unique(
                batch["cluster"].to_numpy(), return_index=True
            )
            points = np.pad(
                _to_point_matrix(batch), [(0, 0), (0, 1)], constant_values=1
            )
            high, low = (
                np.add.reduceat(half, starts).astype(object)
                for half in (points >> 32, points & 2**32 - 1)
            )
            sums[cluster_ids] += (high << 32) + low
        cells = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "cell": cells,
                "part": pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38, 0)),
            }
        )

    partial_sums_df = state_df.select("cluster", "point").mapInArrow(
        compute_partial_sums, "cell long, part decimal(38,0)"
    )
    totals = np.zeros(shape, object)
    for cell, total in partial_sums_df.groupBy("cell").sum("part").collect():
        totals.flat[cell] = int(total)
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _to_point_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)
