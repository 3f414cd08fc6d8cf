-- Every valid point with its nearest of the first 8 initial centroids (squared Euclidean).
WITH pts AS (
    SELECT point_id, features AS f FROM points
    WHERE features IS NOT NULL
      AND len(features) = (SELECT max(len(centroid)) FROM initial_centroids WHERE cluster < 8)
      AND list_count(features) = len(features)
),
c0 AS (
    SELECT cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn FROM initial_centroids WHERE cluster < 8
),
a1 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c0 c
    ) WHERE rn = 1
)
SELECT point_id, cluster, dist AS distance FROM a1
