-- Per user: ratings strictly above the mean of the user's positive ratings.
WITH m AS (
    SELECT user_id, avg(rating) FILTER (WHERE rating > 0) AS m FROM ratings GROUP BY user_id
)
SELECT m.user_id, CAST(count(r.rating) FILTER (WHERE r.rating > m.m) AS BIGINT) AS n_above
FROM m JOIN ratings r USING (user_id)
GROUP BY m.user_id
