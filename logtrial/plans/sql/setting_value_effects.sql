-- Successful training trials per setting value: count, mean cost, mean cost relative to the experiment.
WITH cfg AS (
  SELECT experiment_id, configuration_id, any_value(parameters) AS parameters
  FROM configurations GROUP BY experiment_id, configuration_id
),
flags AS (SELECT DISTINCT experiment_id, unnest(map_keys(parameters)) AS flag FROM cfg),
space AS (SELECT f.experiment_id, d.* FROM flags f JOIN domains d ON f.flag = d.flag),
v AS (
  SELECT c.experiment_id, c.configuration_id, s.position, s.setting, s.flag, s."default" AS dflt,
         element_at(c.parameters, s.flag)[1] AS rec
  FROM cfg c JOIN space s ON c.experiment_id = s.experiment_id
),
eff AS (
  SELECT experiment_id, configuration_id, setting,
         CASE WHEN rec IS NOT NULL AND rec <> '' THEN rec ELSE dflt END AS value
  FROM v
),
ok AS (
  SELECT DISTINCT t.* FROM trials t JOIN instances i ON t.instance = i.instance
  WHERE i.split = 'training' AND t.execution_status AND t.cost IS NOT NULL
),
m AS (SELECT experiment_id, avg(cost) AS mu FROM ok GROUP BY experiment_id),
rel AS (SELECT ok.experiment_id, ok.configuration_id, ok.cost, ok.cost / m.mu AS rel FROM ok JOIN m USING (experiment_id))
SELECT eff.setting, eff.value, count(*) AS trials, avg(rel.cost) AS mean_cost, avg(rel.rel) AS mean_rel
FROM rel JOIN eff ON rel.experiment_id = eff.experiment_id AND rel.configuration_id = eff.configuration_id
GROUP BY eff.setting, eff.value
