-- Per user: on each score line, scores strictly above the mean of the line's
-- positive scores, summed over the user's lines.
WITH lines AS (
    SELECT user_id, scores,
           list_filter(scores, lambda x: x > 0) AS pos
    FROM score_rows
),
per_line AS (
    SELECT user_id,
           CASE WHEN coalesce(len(pos), 0) > 0
                THEN len(list_filter(scores, lambda x: x > list_reduce(pos, lambda a, b: a + b) / len(pos)))
                ELSE 0 END AS n
    FROM lines
)
SELECT user_id, CAST(sum(n) AS BIGINT) AS n_above FROM per_line GROUP BY user_id
