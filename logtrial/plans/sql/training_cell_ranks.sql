-- Mean-rank of each training cell's cost within its (experiment, instance).
WITH cells AS (
  SELECT experiment_id, configuration_id, instance_id, avg(cost) AS cost
  FROM (SELECT DISTINCT t.* FROM trials t JOIN instances i ON t.instance = i.instance WHERE i.split = 'training') d
  WHERE cost IS NOT NULL
  GROUP BY experiment_id, configuration_id, instance_id
)
SELECT experiment_id, instance_id, configuration_id, cost,
       CAST(rank() OVER (PARTITION BY experiment_id, instance_id ORDER BY cost) AS DOUBLE)
       + (count(*) OVER (PARTITION BY experiment_id, instance_id, cost) - 1) / 2.0 AS rank
FROM cells
