-- Every raw line that its feed's format rule rejects; unknown feeds are rejected.
WITH l AS (SELECT line_id, feed, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines)
SELECT line_id, feed, line FROM l
WHERE NOT (CASE feed
        WHEN 'ratings' THEN coalesce((len(t) >= 4 AND t[1] <> '' AND coalesce(regexp_full_match(t[2], '-?[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AND coalesce(regexp_full_match(t[4], '-?[0-9]+') AND TRY_CAST(t[4] AS BIGINT) IS NOT NULL, false)), false)
        WHEN 'genres' THEN coalesce((len(t) >= 2 AND coalesce(regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL, false)), false)
        WHEN 'titles' THEN coalesce((strpos(line, ',') > 0 AND coalesce(regexp_full_match(split_part(line, ',', 1), '-?[0-9]+') AND TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NOT NULL, false) AND substr(line, strpos(line, ',') + 1) <> ''), false)
        WHEN 'scores' THEN coalesce((t[1] <> '' AND coalesce(list_bool_and(list_transform(t[2:], lambda x: coalesce(regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false))), true)), false)
        WHEN 'baskets' THEN coalesce((t[1] <> '' AND coalesce(list_bool_and(list_transform(t[2:], lambda x: coalesce(regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))), true)), false)
        WHEN 'points' THEN coalesce((len(t) >= 1 AND list_bool_and(list_transform(t, lambda x: coalesce(regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)))), false)
        WHEN 'edges' THEN coalesce((len(e) >= 2 AND coalesce(regexp_full_match(e[1], '-?[0-9]+') AND TRY_CAST(e[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(e[2], '-?[0-9]+') AND TRY_CAST(e[2] AS BIGINT) IS NOT NULL, false)), false)
        ELSE false END)
