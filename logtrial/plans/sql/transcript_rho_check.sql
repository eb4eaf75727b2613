-- Printed rho against (n W - 1) / (n - 1), within print rounding, for steps after the first.
WITH steps AS (
WITH l AS (
  SELECT file, line_no, any_value(line) AS line FROM race_transcripts GROUP BY file, line_no
),
numbered AS (
  SELECT file, line_no, line,
         sum(CASE WHEN regexp_matches(line, '^\| \|\s*Instance') THEN 1 ELSE 0 END)
           OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS race
  FROM l
),
cells AS (
  SELECT file, race, string_split(line, '|') AS p
  FROM numbered WHERE regexp_matches(line, '^\|[xc=!.\-]\|')
),
v AS (
  SELECT file, race, p[2] AS marker,
         nullif(trim(p[3]), 'NA') AS step, nullif(trim(p[4]), 'NA') AS alive, nullif(trim(p[5]), 'NA') AS best,
         nullif(trim(p[6]), 'NA') AS mean_best, nullif(trim(p[7]), 'NA') AS experiments, nullif(trim(p[8]), 'NA') AS wtime,
         nullif(trim(p[9]), 'NA') AS rho, nullif(trim(p[10]), 'NA') AS kendall_w, nullif(trim(p[11]), 'NA') AS qvar
  FROM cells
)
SELECT file, CAST(race AS INTEGER) AS race, TRY_CAST(step AS INTEGER) AS step, marker,
       TRY_CAST(alive AS INTEGER) AS alive, TRY_CAST(best AS INTEGER) AS best_id,
       TRY_CAST(mean_best AS DOUBLE) + 0.0 AS mean_best, TRY_CAST(experiments AS INTEGER) AS experiments,
       CAST(TRY_CAST(split_part(wtime, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(wtime, ':', 2) AS INTEGER) * 60
            + TRY_CAST(split_part(wtime, ':', 3) AS INTEGER) AS INTEGER) AS wall_seconds,
       TRY_CAST(rho AS DOUBLE) + 0.0 AS rho, TRY_CAST(kendall_w AS DOUBLE) + 0.0 AS kendall_w, TRY_CAST(qvar AS DOUBLE) + 0.0 AS qvar
FROM v
)
SELECT file, race, step, rho, (step * kendall_w - 1) / (step - 1.0) AS expected_rho,
       abs(rho - (step * kendall_w - 1) / (step - 1.0)) <= 0.0051 + 0.0051 * step / (step - 1.0) AS ok
FROM steps
WHERE rho IS NOT NULL AND kendall_w IS NOT NULL AND step > 1
