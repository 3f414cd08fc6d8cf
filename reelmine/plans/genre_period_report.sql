-- Per genre and period: average of the non-null ratings, their count, and the
-- most-reviewed movie (all rows counting) with its title.
WITH occ AS (
    SELECT movie_id, regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
    FROM (SELECT movie_id, unnest(genres) AS g FROM movie_genres)
    WHERE g IS NOT NULL
),
r AS (
    SELECT movie_id, rating, CAST(floor(year(make_timestamp(ts * 1000000)) / 5) * 5 AS INTEGER) AS period
    FROM ratings
),
j AS (SELECT r.*, occ.genre FROM r JOIN occ USING (movie_id)),
a AS (
    SELECT genre, period, avg(rating) AS avg_rating, CAST(count(rating) AS BIGINT) AS n_rated
    FROM j GROUP BY genre, period
),
c AS (
    SELECT period, genre, movie_id, CAST(count(*) AS BIGINT) AS review_count
    FROM j GROUP BY period, genre, movie_id
),
ranked AS (
    SELECT c.period, c.genre, c.review_count, c.movie_id, t.title,
           row_number() OVER (PARTITION BY c.period, c.genre
                              ORDER BY c.review_count DESC, t.title IS NULL, t.title, c.movie_id) AS rn
    FROM c LEFT JOIN movie_titles t ON t.movie_id = c.movie_id
)
SELECT k.genre, k.period, a.avg_rating, a.n_rated, k.review_count, k.movie_id, k.title
FROM ranked k JOIN a ON a.genre = k.genre AND a.period = k.period
WHERE k.rn = 1
