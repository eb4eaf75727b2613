-- After each training instance, the leader among configurations complete so far.
WITH cells AS (
  SELECT experiment_id, configuration_id, instance_id, avg(cost) AS cost
  FROM (SELECT DISTINCT t.* FROM trials t JOIN instances i ON t.instance = i.instance WHERE i.split = 'training') d
  WHERE cost IS NOT NULL
  GROUP BY experiment_id, configuration_id, instance_id
),
steps AS (
  SELECT experiment_id, instance_id, CAST(dense_rank() OVER (PARTITION BY experiment_id ORDER BY instance_id) AS INTEGER) AS step
  FROM (SELECT DISTINCT experiment_id, instance_id FROM cells) x
),
sc AS (SELECT c.*, s.step FROM cells c JOIN steps s USING (experiment_id, instance_id)),
complete AS (
  SELECT s.experiment_id, s.step AS upto, c.configuration_id
  FROM steps s JOIN sc c ON c.experiment_id = s.experiment_id AND c.step <= s.step
  GROUP BY s.experiment_id, s.step, c.configuration_id
  HAVING count(*) = s.step
),
ranked AS (
  SELECT a.experiment_id, a.upto, c.configuration_id, c.cost,
         CAST(rank() OVER (PARTITION BY a.experiment_id, a.upto, c.step ORDER BY c.cost) AS DOUBLE)
         + (count(*) OVER (PARTITION BY a.experiment_id, a.upto, c.step, c.cost) - 1) / 2.0 AS rank
  FROM complete a JOIN sc c ON c.experiment_id = a.experiment_id AND c.configuration_id = a.configuration_id AND c.step <= a.upto
),
sums AS (
  SELECT experiment_id, upto, configuration_id, sum(rank) AS rank_sum, avg(cost) AS mean_cost
  FROM ranked GROUP BY experiment_id, upto, configuration_id
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, upto ORDER BY rank_sum, mean_cost, configuration_id) AS pos,
         count(*) OVER (PARTITION BY experiment_id, upto) AS alive
  FROM sums
)
SELECT o.experiment_id, o.upto AS step, s.instance_id, CAST(o.alive AS INTEGER) AS alive, o.configuration_id AS best_id, o.mean_cost AS mean_best
FROM ordered o JOIN steps s ON s.experiment_id = o.experiment_id AND s.step = o.upto
WHERE o.pos = 1
