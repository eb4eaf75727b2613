-- Per experiment: rows, failed, lost, duplicated rows and cells run more than once.
WITH raw AS (
  SELECT experiment_id, count(*) AS rows,
         count(*) FILTER (WHERE NOT execution_status) AS failed,
         count(*) FILTER (WHERE cost IS NULL) AS lost
  FROM trials GROUP BY experiment_id
),
d AS (SELECT DISTINCT * FROM trials),
nd AS (SELECT experiment_id, count(*) AS n FROM d GROUP BY experiment_id),
rc AS (
  SELECT experiment_id, count(*) AS retried_cells
  FROM (SELECT experiment_id, configuration_id, instance_id FROM d GROUP BY ALL HAVING count(*) >= 2) x
  GROUP BY experiment_id
)
SELECT raw.experiment_id, rows, failed, lost, rows - nd.n AS duplicate_rows, coalesce(rc.retried_cells, 0) AS retried_cells
FROM raw JOIN nd USING (experiment_id) LEFT JOIN rc USING (experiment_id)
