-- Kendall's W and Spearman's rho per experiment from the Friedman statistic.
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
  SELECT experiment_id, configuration_id, sum(rank) AS rj, sum(rank * rank) AS r2, count(*) AS n
  FROM ranked GROUP BY experiment_id, configuration_id
),
f AS (
  SELECT experiment_id, CAST(count(*) AS DOUBLE) AS k, CAST(max(n) AS DOUBLE) AS n, sum(r2) AS a, sum(rj * rj) AS b
  FROM scores GROUP BY experiment_id
),
t AS (
  SELECT experiment_id, k, n,
         CASE WHEN k >= 2 AND a - n * k * (k + 1) * (k + 1) / 4 <> 0
              THEN (k - 1) * (b - n * n * k * (k + 1) * (k + 1) / 4) / (a - n * k * (k + 1) * (k + 1) / 4) END AS t
  FROM f
)
SELECT experiment_id,
       CASE WHEN n > 1 AND t IS NOT NULL THEN t / (n * (k - 1)) END AS w,
       CASE WHEN n > 1 AND t IS NOT NULL THEN (n * t / (n * (k - 1)) - 1) / (n - 1) END AS rho
FROM t
