-- Frequent itemsets of size 1 to 3 from parsed basket lines, s = 1% of valid lines (at least 2).
WITH baskets AS (
SELECT * FROM (
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'baskets')
SELECT line_id, t[1] AS basket_id, list_transform(t[2:], lambda x: CAST(x AS BIGINT)) AS items
FROM l WHERE (t[1] <> '' AND coalesce(list_bool_and(list_transform(t[2:], lambda x: coalesce(regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))), true))
)
),
b AS (SELECT row_number() OVER () AS rid, items FROM baskets),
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
SELECT [item] AS items, 1 AS size, CAST(support AS BIGINT) AS support FROM f1
UNION ALL SELECT [a, b], 2, CAST(support AS BIGINT) FROM f2
UNION ALL SELECT [a, b, c], 3, CAST(support AS BIGINT) FROM f3
