-- Per first address: lines, distinct files and input sets, first and last valid written time.
WITH a AS (
  SELECT instance, source,
         nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word,
         CASE WHEN NOT regexp_matches(line, '^\s*$') THEN
           list_transform(regexp_extract_all(line, '("[^"]*"?[^ ]*|[^ ]*)( |$)', 1)[1:5],
                          lambda x: nullif(CASE WHEN starts_with(x, '"') THEN regexp_replace(x, '^"([^"]*)"?', '\1') ELSE x END, ''))
         END AS c
  FROM access_lines
),
t AS (
  SELECT word, source, instance,
         CASE WHEN c[4] IS NOT NULL AND c[5] IS NOT NULL AND regexp_full_match(c[4] || ' ' || c[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(c[4] || ' ' || c[5] AS TIMESTAMP) END AS ts
  FROM a
)
SELECT word, count(*) AS lines, count(DISTINCT source) AS files, count(DISTINCT instance) AS input_sets,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM t WHERE word IS NOT NULL GROUP BY word
