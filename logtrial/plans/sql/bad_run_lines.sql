-- Run-log lines that cannot be loaded: empty, not one JSON object, or lacking begin or total.
SELECT file, line, reason
FROM (
  SELECT file, line,
         CASE WHEN regexp_matches(line, '^\s*$') THEN 'empty'
              WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
              WHEN json_extract_string(line, '$.begin') IS NULL OR json_extract_string(line, '$.total') IS NULL THEN 'missing_field'
         END AS reason
  FROM run_log
) c
WHERE reason IS NOT NULL
