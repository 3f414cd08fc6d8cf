-- Per-user basket lines in byte order of the user id, numbered from 1.
WITH b AS (
    SELECT user_id AS basket_id, list_sort(list(movie_id)) AS items FROM ratings GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY CAST(basket_id AS BLOB)) AS BIGINT) AS seq,
       basket_id || ',' || array_to_string(items, ',') AS line
FROM b
