-- Basket lines into typed baskets: first token non-empty, every later token an integer.
WITH l AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS e FROM raw_lines WHERE feed = 'baskets')
SELECT line_id, t[1] AS basket_id, list_transform(t[2:], lambda x: CAST(x AS BIGINT)) AS items
FROM l WHERE (t[1] <> '' AND coalesce(list_bool_and(list_transform(t[2:], lambda x: coalesce(regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))), true))
