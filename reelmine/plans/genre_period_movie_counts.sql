-- Rating-row count of every movie within each five-year period and genre.
WITH occ AS (
    SELECT movie_id, regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
    FROM (SELECT movie_id, unnest(genres) AS g FROM movie_genres)
    WHERE g IS NOT NULL
),
r AS (
    SELECT movie_id, CAST(floor(year(make_timestamp(ts * 1000000)) / 5) * 5 AS INTEGER) AS period
    FROM ratings
)
SELECT period, genre, movie_id, CAST(count(*) AS BIGINT) AS review_count
FROM r JOIN occ USING (movie_id)
GROUP BY period, genre, movie_id
