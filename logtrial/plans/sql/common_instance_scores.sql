-- Rank sum, mean cost and instance count per configuration over common instances.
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
ranked AS (
  SELECT c.experiment_id, c.configuration_id, c.instance_id, c.cost,
         CAST(rank() OVER (PARTITION BY c.experiment_id, c.instance_id ORDER BY c.cost) AS DOUBLE)
         + (count(*) OVER (PARTITION BY c.experiment_id, c.instance_id, c.cost) - 1) / 2.0 AS rank
  FROM cells c JOIN full_inst f ON c.experiment_id = f.experiment_id AND c.instance_id = f.instance_id
)
SELECT experiment_id, configuration_id, sum(rank) AS rank_sum, avg(cost) AS mean_cost, count(*) AS n_instances
FROM ranked GROUP BY experiment_id, configuration_id
