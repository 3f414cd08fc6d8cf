-- PageRank, B = 0.8, T = 5: N = distinct sources, start 1/N, sources without in-edges
-- contributing 1/N in round 1 and (1 - B)/N later, no normalization.
WITH e AS (SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM deg),
w AS (SELECT e.src, e.dst, 1.0 / deg.d AS w FROM e JOIN deg USING (src)),
r1 AS (
    SELECT w.dst AS node, (1 - 0.8) / nn.n + 0.8 * sum(w.w / nn.n) AS rank
    FROM w CROSS JOIN nn GROUP BY w.dst, nn.n
),
r2 AS (
    SELECT w.dst AS node, (1 - 0.8) / nn.n + 0.8 * sum(w.w * coalesce(p.rank, (1 - 0.8) / nn.n)) AS rank
    FROM w CROSS JOIN nn LEFT JOIN r1 p ON p.node = w.src
    GROUP BY w.dst, nn.n
),
r3 AS (
    SELECT w.dst AS node, (1 - 0.8) / nn.n + 0.8 * sum(w.w * coalesce(p.rank, (1 - 0.8) / nn.n)) AS rank
    FROM w CROSS JOIN nn LEFT JOIN r2 p ON p.node = w.src
    GROUP BY w.dst, nn.n
),
r4 AS (
    SELECT w.dst AS node, (1 - 0.8) / nn.n + 0.8 * sum(w.w * coalesce(p.rank, (1 - 0.8) / nn.n)) AS rank
    FROM w CROSS JOIN nn LEFT JOIN r3 p ON p.node = w.src
    GROUP BY w.dst, nn.n
),
r5 AS (
    SELECT w.dst AS node, (1 - 0.8) / nn.n + 0.8 * sum(w.w * coalesce(p.rank, (1 - 0.8) / nn.n)) AS rank
    FROM w CROSS JOIN nn LEFT JOIN r4 p ON p.node = w.src
    GROUP BY w.dst, nn.n
)
SELECT node, rank FROM r5
