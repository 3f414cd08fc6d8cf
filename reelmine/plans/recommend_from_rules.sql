-- Up to ten unseen movies per user by the best confidence of the rules from seen ones, s = 0.5% of users (at least 2).
WITH b AS (
    SELECT row_number() OVER () AS rid, items
    FROM (SELECT user_id, list(movie_id) AS items FROM ratings GROUP BY user_id)
),
params AS (SELECT greatest(2, (count(*) + 199) // 200) AS s FROM b),
occ AS (SELECT rid, unnest(items) AS item FROM b),
f1 AS (
    SELECT item, count(*) AS support FROM occ WHERE item IS NOT NULL
    GROUP BY item HAVING count(*) >= (SELECT s FROM params)
),
d AS (SELECT DISTINCT rid, item FROM occ WHERE item IN (SELECT item FROM f1)),
f2 AS (
    SELECT x.item AS a, y.item AS b, count(*) AS support
    FROM d x JOIN d y ON x.rid = y.rid AND x.item < y.item
    GROUP BY x.item, y.item HAVING count(*) >= (SELECT s FROM params)
),
rules AS (
    SELECT a AS antecedent, b AS consequent, f2.support / f1.support AS confidence FROM f2 JOIN f1 ON f1.item = f2.a
    UNION ALL
    SELECT b, a, f2.support / f1.support FROM f2 JOIN f1 ON f1.item = f2.b
),
seen AS (SELECT DISTINCT user_id, movie_id FROM ratings),
best AS (
    SELECT seen.user_id, consequent AS movie_id, max(confidence) AS score
    FROM seen JOIN rules ON antecedent = seen.movie_id
    WHERE NOT EXISTS (SELECT 1 FROM seen o WHERE o.user_id = seen.user_id AND o.movie_id = consequent)
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INT) AS position FROM best
    QUALIFY position <= 10
)

SELECT user_id, position, movie_id, title, score FROM ranked LEFT JOIN movie_titles USING (movie_id)
