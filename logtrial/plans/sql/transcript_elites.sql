-- One row per listed elite configuration, settings keyed by the block's header names.
WITH l AS (
  SELECT file, line_no, any_value(line) AS line FROM race_transcripts GROUP BY file, line_no
),
a AS (
  SELECT file, line_no, line,
         sum(CASE WHEN regexp_matches(line, '^\| \|\s*Instance') THEN 1 ELSE 0 END) OVER w AS race,
         max(CASE WHEN contains(line, 'Elite configurations') THEN line_no END) OVER w AS last_elite,
         max(CASE WHEN starts_with(line, '#') OR regexp_matches(line, '^\s*$') THEN line_no END) OVER w AS last_term
  FROM l
  WINDOW w AS (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rows AS (
  SELECT a.file, a.race, a.line_no - a.last_elite - 1 AS position, a.line, h.line AS header
  FROM a JOIN l h ON h.file = a.file AND h.line_no = a.last_elite + 1
  WHERE a.last_elite IS NOT NULL AND a.line_no >= a.last_elite + 2 AND coalesce(a.last_term, -1) <= a.last_elite
),
tok AS (
  SELECT file, race, position, regexp_split_to_array(trim(line), '\s+') AS t, regexp_split_to_array(trim(header), '\s+') AS h
  FROM rows
)
SELECT file, CAST(race AS INTEGER) AS race, CAST(position AS INTEGER) AS position, TRY_CAST(t[1] AS INTEGER) AS configuration_id,
       map_from_entries([{'key': h[i], 'value': t[i + 1]} for i in range(1, len(h) + 1) if t[i + 1] IS NOT NULL]) AS parameters
FROM tok
