-- Frequent itemsets (as in frequent_itemsets) written as i1,...,ik,support lines.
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
),
f3 AS (
    SELECT x.item AS a, y.item AS b, z.item AS c, count(*) AS support
    FROM d x
    JOIN d y ON x.rid = y.rid AND x.item < y.item
    JOIN d z ON x.rid = z.rid AND y.item < z.item
    WHERE (x.item, y.item) IN (SELECT (a, b) FROM f2)
      AND (x.item, z.item) IN (SELECT (a, b) FROM f2)
      AND (y.item, z.item) IN (SELECT (a, b) FROM f2)
    GROUP BY x.item, y.item, z.item HAVING count(*) >= (SELECT s FROM params)
)
SELECT 1 AS size, CAST(item AS VARCHAR) || ',' || CAST(support AS VARCHAR) AS line FROM f1
UNION ALL SELECT 2, concat_ws(',', a, b, support) FROM f2
UNION ALL SELECT 3, concat_ws(',', a, b, c, support) FROM f3
