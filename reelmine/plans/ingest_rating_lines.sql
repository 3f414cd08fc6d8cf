-- Rating lines into typed ratings: four comma tokens at least, first non-empty,
-- second and fourth integers, third a decimal; trailing empty tokens dropped.
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'ratings')
SELECT line_id, t[1] AS user_id, CAST(t[2] AS BIGINT) AS movie_id, TRY_CAST(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS rating, CAST(t[4] AS BIGINT) AS ts
FROM l WHERE (len(t) >= 4 AND t[1] <> '' AND coalesce(regexp_full_match(t[2], '-?[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AND coalesce(regexp_full_match(t[4], '-?[0-9]+') AND TRY_CAST(t[4] AS BIGINT) IS NOT NULL, false))
