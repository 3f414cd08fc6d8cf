WITH RECURSIVE history AS (
    SELECT user_id, movie_id, min(ts) AS first_ts FROM ratings GROUP BY ALL
), least AS (
    SELECT greatest(5, ceil(count(DISTINCT user_id) / 100)) AS n FROM history
), steps AS (
    SELECT [movie_id] AS movies, user_id, first_ts FROM history
    UNION ALL
    SELECT movies, user_id, first_ts
    FROM (
        SELECT list_append(s.movies, h.movie_id) AS movies, h.user_id, h.first_ts,
               count(*) OVER (PARTITION BY list_append(s.movies, h.movie_id)) AS followers
        FROM steps s JOIN history h ON h.user_id = s.user_id AND h.first_ts > s.first_ts
    )
    WHERE followers >= (SELECT n FROM least)
), sequences AS (
    SELECT movies, count(*) AS support FROM steps WHERE len(movies) > 1 GROUP BY movies
), owned AS (
    SELECT movies, user_id
    FROM (SELECT movies, unnest(movies) AS movie_id FROM sequences) JOIN history USING (movie_id)
    GROUP BY movies, user_id
    HAVING count(*) = len(movies)
)
SELECT movies, any_value(support) AS support, any_value(support) / count(*) AS order_share
FROM sequences JOIN owned USING (movies)
GROUP BY movies
