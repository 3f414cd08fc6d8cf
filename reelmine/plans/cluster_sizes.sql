-- Size and summed squared distance of each cluster after 10 k-means rounds (k = 8).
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
),
c1 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a1)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a2 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c1 c
    ) WHERE rn = 1
),
c2 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a2)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a3 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c2 c
    ) WHERE rn = 1
),
c3 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a3)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a4 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c3 c
    ) WHERE rn = 1
),
c4 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a4)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a5 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c4 c
    ) WHERE rn = 1
),
c5 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a5)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a6 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c5 c
    ) WHERE rn = 1
),
c6 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a6)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a7 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c6 c
    ) WHERE rn = 1
),
c7 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a7)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a8 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c7 c
    ) WHERE rn = 1
),
c8 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a8)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a9 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c8 c
    ) WHERE rn = 1
),
c9 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a9)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
a10 AS (
    SELECT point_id, f, cluster, dist FROM (
        SELECT p.point_id, p.f, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c9 c
    ) WHERE rn = 1
),
c10 AS (
    SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, centroid, list_reduce(list_transform(centroid, lambda v: v * v), lambda x, y: x + y) AS sqn
    FROM (
        SELECT cluster, list(v ORDER BY dim) AS centroid FROM (
            SELECT cluster, dim, avg(v) AS v
            FROM (SELECT cluster, unnest(f) AS v, generate_subscripts(f, 1) AS dim FROM a10)
            GROUP BY cluster, dim
        ) GROUP BY cluster
    )
),
fin AS (
    SELECT point_id, cluster, dist FROM (
        SELECT p.point_id, c.cluster, list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y) AS dist,
               row_number() OVER (PARTITION BY p.point_id ORDER BY list_reduce(list_transform(range(1, len(p.f) + 1), lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])), lambda x, y: x + y), c.sqn, c.cluster) AS rn
        FROM pts p CROSS JOIN c10 c
    ) WHERE rn = 1
)
SELECT c.cluster, CAST(count(f.point_id) AS BIGINT) AS n_points, coalesce(sum(f.dist), 0.0) AS sum_distance
FROM c10 c LEFT JOIN fin f ON f.cluster = c.cluster
GROUP BY c.cluster
