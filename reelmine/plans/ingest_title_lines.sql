-- Title lines into one title per movie (all text after the first comma), the latest line winning.
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'titles')
SELECT CAST(split_part(line, ',', 1) AS BIGINT) AS movie_id, arg_max(substr(line, strpos(line, ',') + 1), line_id) AS title, max(line_id) AS line_id
FROM l WHERE (strpos(line, ',') > 0 AND coalesce(regexp_full_match(split_part(line, ',', 1), '-?[0-9]+') AND TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NOT NULL, false) AND substr(line, strpos(line, ',') + 1) <> '') GROUP BY CAST(split_part(line, ',', 1) AS BIGINT)
