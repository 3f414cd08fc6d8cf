-- Edge lines of two white-space-separated integer node ids into typed links.
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'edges')
SELECT line_id, CAST(e[1] AS BIGINT) AS src, CAST(e[2] AS BIGINT) AS dst
FROM l WHERE (len(e) >= 2 AND coalesce(regexp_full_match(e[1], '-?[0-9]+') AND TRY_CAST(e[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(e[2], '-?[0-9]+') AND TRY_CAST(e[2] AS BIGINT) IS NOT NULL, false))
