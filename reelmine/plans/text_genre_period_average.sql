-- Average rating per genre and period from parsed rating and genre lines.
WITH ratings AS (
SELECT * FROM (
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'ratings')
SELECT line_id, t[1] AS user_id, CAST(t[2] AS BIGINT) AS movie_id, TRY_CAST(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS rating, CAST(t[4] AS BIGINT) AS ts
FROM l WHERE (len(t) >= 4 AND t[1] <> '' AND coalesce(regexp_full_match(t[2], '-?[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AND coalesce(regexp_full_match(t[4], '-?[0-9]+') AND TRY_CAST(t[4] AS BIGINT) IS NOT NULL, false))
)
),
movie_genres AS (
SELECT * FROM (
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'genres')
SELECT CAST(t[1] AS BIGINT) AS movie_id, arg_max(t[2:], line_id) AS genres, max(line_id) AS line_id
FROM l WHERE (len(t) >= 2 AND coalesce(regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL, false)) GROUP BY CAST(t[1] AS BIGINT)
)
),
occ AS (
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
