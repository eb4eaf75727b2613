-- Third field of each non-blank log line and its text before the first tab.
WITH fields AS (
  SELECT instance, source, line_no, line,
         list_transform(regexp_extract_all(line, '("[^"]*"?[^ ]*|[^ ]*)( |$)', 1)[1:5],
                        lambda x: nullif(CASE WHEN starts_with(x, '"') THEN regexp_replace(x, '^"([^"]*)"?', '\1') ELSE x END, '')) AS c
  FROM access_lines
  WHERE NOT regexp_matches(line, '^\s*$')
),
f AS (
  SELECT instance, source, line_no, line, c[1] AS _c0, c[2] AS _c1, c[3] AS _c2, c[4] AS _c3, c[5] AS _c4,
         CASE WHEN c[3] IS NOT NULL THEN split_part(c[3], chr(9), 1) END AS ip,
         CASE WHEN c[4] IS NOT NULL AND c[5] IS NOT NULL AND regexp_full_match(c[4] || ' ' || c[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(c[4] || ' ' || c[5] AS TIMESTAMP) END AS ts
  FROM fields
)
SELECT _c2 AS field, ip AS item FROM f
