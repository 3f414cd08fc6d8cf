-- Coordinate lines into feature vectors: every token a decimal.
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'points')
SELECT line_id, list_transform(t, lambda x: TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS features
FROM l WHERE (len(t) >= 1 AND list_bool_and(list_transform(t, lambda x: coalesce(regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false))))
