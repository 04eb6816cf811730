-- Plain rounds of k-means, in which every vector is compared with every centroid.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
firsts AS (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id) NULLS LAST, point) - 1 AS cluster, point FROM points
),
centroids (step, cluster, centroid) AS (
    SELECT 0, cluster::INT, point FROM firsts WHERE cluster < 40
    UNION ALL
    (
        WITH members AS (
            SELECT cluster, point
            FROM points, centroids
            QUALIFY row_number() OVER (
                PARTITION BY serial
                ORDER BY list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)]), cluster
            ) = 1
        ),
        sums AS (
            SELECT cluster, axis, sum(x) AS total, count(*) AS n
            FROM (SELECT cluster, unnest(point) AS x, unnest(range(64)) AS axis FROM members)
            GROUP BY cluster, axis
        ),
        means AS (
            -- Whole division goes towards zero, and a mean is to go down.
            SELECT cluster, list((total // n - (total % n < 0)::INT)::BIGINT ORDER BY axis) AS mean
            FROM sums
            GROUP BY cluster
        )
        SELECT step + 1, cluster, coalesce(mean, centroid) FROM centroids LEFT JOIN means USING (cluster) WHERE step < 5
    )
),
assigned AS (
    SELECT
        vec_id,
        cluster,
        centroid,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)])::BIGINT AS distance
    FROM points, centroids
    WHERE step = 5
    QUALIFY row_number() OVER (PARTITION BY serial ORDER BY distance, cluster) = 1
)
SELECT
    vec_id,
    cluster,
    distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
