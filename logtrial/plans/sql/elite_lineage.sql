-- The five lowest-rank-sum configurations per experiment with their and their parent's settings.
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
),
scores AS (
  SELECT experiment_id, configuration_id, sum(rank) AS rank_sum, avg(cost) AS mean_cost
  FROM ranked GROUP BY experiment_id, configuration_id
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY rank_sum, mean_cost, configuration_id) AS position
  FROM scores
),
elites AS (SELECT experiment_id, CAST(position AS INTEGER) AS position, configuration_id FROM ordered WHERE position <= 5),
cfg AS (
  SELECT experiment_id, configuration_id, any_value(parent_id) AS parent_id, any_value(parameters) AS parameters
  FROM configurations GROUP BY experiment_id, configuration_id
)
SELECT e.experiment_id, e.position, e.configuration_id, c.parameters, c.parent_id, p.parameters AS parent_parameters
FROM elites e
LEFT JOIN cfg c ON c.experiment_id = e.experiment_id AND c.configuration_id = e.configuration_id
LEFT JOIN cfg p ON p.experiment_id = e.experiment_id AND p.configuration_id = c.parent_id
