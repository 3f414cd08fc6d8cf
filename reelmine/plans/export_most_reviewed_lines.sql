-- Most-reviewed rows as unquoted comma-joined lines; a missing title prints null.
WITH occ AS (
    SELECT movie_id, regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
    FROM (SELECT movie_id, unnest(genres) AS g FROM movie_genres)
    WHERE g IS NOT NULL
),
r AS (
    SELECT movie_id, CAST(floor(year(make_timestamp(ts * 1000000)) / 5) * 5 AS INTEGER) AS period
    FROM ratings
),
c AS (
    SELECT period, genre, movie_id, count(*) AS review_count
    FROM r JOIN occ USING (movie_id)
    GROUP BY period, genre, movie_id
),
ranked AS (
    SELECT c.period, c.genre, c.review_count, c.movie_id, t.title,
           row_number() OVER (PARTITION BY c.period, c.genre
                              ORDER BY c.review_count DESC, t.title IS NULL, t.title, c.movie_id) AS rn
    FROM c LEFT JOIN movie_titles t ON t.movie_id = c.movie_id
)
SELECT concat_ws(',', CAST(period AS VARCHAR), genre, CAST(review_count AS VARCHAR),
                 CAST(movie_id AS VARCHAR), coalesce(title, 'null')) AS line
FROM ranked WHERE rn = 1
