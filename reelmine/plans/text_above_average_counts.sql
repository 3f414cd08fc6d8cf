-- Per user, scores above their line's positive mean, from parsed score lines.
WITH score_rows AS (
SELECT * FROM (
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'scores')
SELECT line_id, t[1] AS user_id, list_transform(t[2:], lambda x: TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS scores
FROM l WHERE (t[1] <> '' AND coalesce(list_bool_and(list_transform(t[2:], lambda x: coalesce(regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false))), true))
)
),
lines AS (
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
