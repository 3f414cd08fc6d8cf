-- Latest rating per user and movie: largest ts, ties to the larger rating.
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM ratings WHERE rating IS NOT NULL
GROUP BY user_id, movie_id
