-- Items whose occurrence count over all baskets reaches s = 1% of basket rows (at least 2).
WITH params AS (SELECT greatest(2, (count(*) + 99) // 100) AS s FROM baskets),
occ AS (SELECT unnest(items) AS item FROM baskets)
SELECT item, CAST(count(*) AS BIGINT) AS support FROM occ
WHERE item IS NOT NULL
GROUP BY item HAVING count(*) >= (SELECT s FROM params)
