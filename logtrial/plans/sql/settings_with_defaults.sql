-- Every setting of a configuration's space with its recorded value or the default.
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
)
SELECT experiment_id, configuration_id, position, setting,
       CASE WHEN rec IS NOT NULL AND rec <> '' THEN rec ELSE dflt END AS value,
       NOT (rec IS NOT NULL AND rec <> '') AS is_default
FROM v
