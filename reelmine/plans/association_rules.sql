-- Pairwise rules a->b and b->a for pairs held by at least s = 1% of basket rows (at least 2);
-- confidence = pair support / occurrence count of the antecedent.
WITH b AS (SELECT row_number() OVER () AS rid, items FROM baskets),
params AS (SELECT greatest(2, (count(*) + 99) // 100) AS s FROM b),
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
)

SELECT a AS antecedent, b AS consequent, f2.support / f1.support AS confidence FROM f2 JOIN f1 ON f1.item = f2.a
UNION ALL
SELECT b, a, f2.support / f1.support FROM f2 JOIN f1 ON f1.item = f2.b
