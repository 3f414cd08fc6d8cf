-- Genre lines into one genre list per movie, the valid line with the largest line_id winning.
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'genres')
SELECT CAST(t[1] AS BIGINT) AS movie_id, arg_max(t[2:], line_id) AS genres, max(line_id) AS line_id
FROM l WHERE (len(t) >= 2 AND coalesce(regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL, false)) GROUP BY CAST(t[1] AS BIGINT)
