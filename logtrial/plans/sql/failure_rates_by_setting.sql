-- Runs, failures and failure rate per (flag, value) over the domain flags; unset flags count as the default.
WITH runs AS (
WITH d AS (SELECT DISTINCT file, line FROM run_log),
ok AS (
  SELECT file, line,
         json_extract_string(line, '$.begin') AS b,
         json_extract_string(line, '$.end') AS e,
         trim(json_extract_string(line, '$.instance_id')) AS iid,
         trim(json_extract_string(line, '$.configuration_id')) AS cid
  FROM d
  WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_extract_string(line, '$.begin') IS NOT NULL AND json_extract_string(line, '$.total') IS NOT NULL
),
t AS (
  SELECT file, line,
         CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(b AS TIMESTAMP) END AS begin_ts,
         CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(e AS TIMESTAMP) END AS end_ts,
         CASE WHEN regexp_full_match(iid, '[+-]?[0-9]+') THEN TRY_CAST(iid AS BIGINT) END AS instance_id,
         CASE WHEN regexp_full_match(cid, '[+-]?[0-9]+') THEN TRY_CAST(cid AS BIGINT) END AS configuration_id
  FROM ok
)
SELECT file,
       json_extract_string(line, '$.instance') AS instance,
       instance_id, configuration_id,
       json_transform(json_extract(line, '$.parameters'), '"MAP(VARCHAR, VARCHAR)"') AS parameters,
       begin_ts, end_ts,
       TRY_CAST(json_extract_string(line, '$.total') AS DOUBLE) AS total_seconds,
       TRY_CAST(json_extract(line, '$.execution_status') AS BOOLEAN) AS execution_status,
       CAST(begin_ts - INTERVAL 3 HOUR AS DATE) AS run_date
FROM t
),
r AS (SELECT parameters, execution_status FROM runs WHERE execution_status IS NOT NULL),
v AS (
  SELECT d.flag,
         CASE WHEN element_at(r.parameters, d.flag)[1] IS NOT NULL AND element_at(r.parameters, d.flag)[1] <> ''
              THEN element_at(r.parameters, d.flag)[1] ELSE d."default" END AS value,
         r.execution_status
  FROM r CROSS JOIN domains d
)
SELECT flag, value, count(*) AS runs, count(*) FILTER (WHERE NOT execution_status) AS failed,
       count(*) FILTER (WHERE NOT execution_status) / count(*) AS rate
FROM v GROUP BY flag, value
