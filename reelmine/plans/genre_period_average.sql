-- Average rating per genre and five-year period (UTC), every genre occurrence counting.
WITH occ AS (
    SELECT movie_id, regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
    FROM (SELECT movie_id, unnest(genres) AS g FROM movie_genres)
    WHERE g IS NOT NULL
),
r AS (
    SELECT movie_id, rating,
           CAST(floor(year(make_timestamp(ts * 1000000)) / 5) * 5 AS INTEGER) AS period
    FROM ratings
    WHERE rating IS NOT NULL
)
SELECT genre, period, avg(rating) AS avg_rating
FROM r JOIN occ USING (movie_id)
GROUP BY genre, period
