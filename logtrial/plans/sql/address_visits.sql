-- Runs of an address's written times at most half an hour apart.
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
),
valid AS (SELECT ip, ts FROM f WHERE ip IS NOT NULL AND regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') AND ts IS NOT NULL),
marked AS (SELECT ip, ts, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM valid WINDOW w AS (PARTITION BY ip ORDER BY ts)),
numbered AS (SELECT ip, ts, sum(opens) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS lines FROM numbered GROUP BY ip, visit
