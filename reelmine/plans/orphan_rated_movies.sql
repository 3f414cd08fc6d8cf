-- Rated movies missing from the genre or the title catalog, with their row counts.
SELECT r.movie_id, CAST(count(*) AS BIGINT) AS n_ratings,
       bool_and(g.movie_id IS NULL) AS no_genres, bool_and(t.movie_id IS NULL) AS no_title
FROM ratings r
LEFT JOIN movie_genres g ON g.movie_id = r.movie_id
LEFT JOIN movie_titles t ON t.movie_id = r.movie_id
GROUP BY r.movie_id
HAVING bool_and(g.movie_id IS NULL) OR bool_and(t.movie_id IS NULL)
