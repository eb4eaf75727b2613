-- Recorded setting values of unknown flags, of the wrong type, out of range or not a level.
WITH cfg AS (
  SELECT experiment_id, configuration_id, any_value(parameters) AS parameters
  FROM configurations GROUP BY experiment_id, configuration_id
),
e AS (
  SELECT experiment_id, configuration_id, unnest(map_keys(parameters)) AS flag, unnest(map_values(parameters)) AS value FROM cfg
),
j AS (
  SELECT e.*, d.kind, d.low, d.high, d.levels,
         CASE WHEN e.flag = 'executorMemory' THEN regexp_replace(e.value, 'G$', '') ELSE e.value END AS v
  FROM e LEFT JOIN domains d ON e.flag = d.flag
  WHERE e.value IS NOT NULL AND e.value <> ''
),
r AS (
  SELECT experiment_id, configuration_id, flag, value,
         CASE WHEN kind IS NULL THEN 'unknown'
              WHEN kind IN ('i', 'r') AND TRY_CAST(trim(v) AS DOUBLE) IS NULL THEN 'type'
              WHEN kind = 'i' AND NOT (regexp_full_match(trim(v), '[+-]?[0-9]+') AND TRY_CAST(trim(v) AS DOUBLE) BETWEEN low AND high) THEN 'range'
              WHEN kind = 'r' AND NOT (TRY_CAST(trim(v) AS DOUBLE) BETWEEN low AND high) THEN 'range'
              WHEN kind = 'c' AND NOT coalesce(list_contains(levels, value), false) THEN 'level'
         END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
