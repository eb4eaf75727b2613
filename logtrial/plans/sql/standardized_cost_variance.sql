-- Qvar: mean over configurations of the variance of instance-standardized costs.
WITH cells AS (
  SELECT experiment_id, configuration_id, instance_id, avg(cost) AS cost
  FROM (SELECT DISTINCT t.* FROM trials t JOIN instances i ON t.instance = i.instance WHERE i.split = 'training') d
  WHERE cost IS NOT NULL
  GROUP BY experiment_id, configuration_id, instance_id
),
k AS (SELECT experiment_id, count(DISTINCT configuration_id) AS k FROM cells GROUP BY experiment_id),
full_inst AS (
  SELECT c.experiment_id, c.instance_id FROM cells c JOIN k USING (experiment_id)
  GROUP BY c.experiment_id, c.instance_id, k.k HAVING count(*) = k.k
),
common AS (
  SELECT c.* FROM cells c JOIN full_inst f ON c.experiment_id = f.experiment_id AND c.instance_id = f.instance_id
),
m AS (SELECT experiment_id, instance_id, avg(cost) AS mu, stddev_samp(cost) AS sd FROM common GROUP BY experiment_id, instance_id),
z AS (
  SELECT c.experiment_id, c.configuration_id,
         CASE WHEN coalesce(m.sd, 0) = 0 THEN 0.0 ELSE (c.cost - m.mu) / m.sd END AS z
  FROM common c JOIN m ON c.experiment_id = m.experiment_id AND c.instance_id = m.instance_id
),
v AS (SELECT experiment_id, configuration_id, var_samp(z) AS v, count(*) AS n FROM z GROUP BY experiment_id, configuration_id)
SELECT experiment_id, CASE WHEN max(n) >= 2 THEN avg(v) END AS qvar FROM v GROUP BY experiment_id
