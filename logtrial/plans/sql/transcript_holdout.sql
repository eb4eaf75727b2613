-- One row per held-out instance and tested configuration, with the seed when printed.
WITH l AS (
  SELECT file, line_no, any_value(line) AS line FROM race_transcripts GROUP BY file, line_no
),
a AS (
  SELECT file, line_no, line,
         max(CASE WHEN contains(line, 'Testing results') THEN line_no END) OVER w AS last_hold,
         max(CASE WHEN starts_with(line, '#') OR regexp_matches(line, '^\s*$') THEN line_no END) OVER w AS last_term
  FROM l
  WINDOW w AS (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rows AS (
  SELECT a.file, a.line, h.line AS header
  FROM a JOIN l h ON h.file = a.file AND h.line_no = a.last_hold + 1
  WHERE a.last_hold IS NOT NULL AND a.line_no >= a.last_hold + 2 AND coalesce(a.last_term, -1) <= a.last_hold
),
tok AS (
  SELECT file, regexp_split_to_array(trim(line), '\s+') AS t, regexp_split_to_array(trim(header), '\s+') AS h FROM rows
),
marked AS (SELECT file, t, h, h[1] = 'seeds' AS has_seeds FROM tok WHERE suffix(t[1], 't')),
cells AS (
  SELECT file, t[1] AS instance, CASE WHEN has_seeds THEN TRY_CAST(t[2] AS BIGINT) END AS seed,
         unnest(CASE WHEN has_seeds THEN h[2:] ELSE h END) AS cfg,
         unnest(CASE WHEN has_seeds THEN t[3:] ELSE t[2:] END) AS v
  FROM marked
)
SELECT file, instance, seed, TRY_CAST(cfg AS INTEGER) AS configuration_id, TRY_CAST(v AS DOUBLE) AS cost
FROM cells WHERE cfg IS NOT NULL
