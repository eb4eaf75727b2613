-- Each configuration's settings as one launcher command line in domain order.
WITH cfg AS (
  SELECT experiment_id, configuration_id, any_value(parameters) AS parameters
  FROM configurations GROUP BY experiment_id, configuration_id
),
flags AS (SELECT DISTINCT experiment_id, unnest(map_keys(parameters)) AS flag FROM cfg),
space AS (SELECT f.experiment_id, d.* FROM flags f JOIN domains d ON f.flag = d.flag),
v AS (
  SELECT c.experiment_id, c.configuration_id, s.position, s.flag, s."default" AS dflt,
         element_at(c.parameters, s.flag)[1] AS rec
  FROM cfg c JOIN space s ON c.experiment_id = s.experiment_id
),
t AS (
  SELECT experiment_id, configuration_id, position,
         '--' || flag || ' ' || CASE WHEN flag = 'executorMemory'
                                     THEN regexp_replace(CASE WHEN rec IS NOT NULL AND rec <> '' THEN rec ELSE dflt END, 'G$', '')
                                     ELSE CASE WHEN rec IS NOT NULL AND rec <> '' THEN rec ELSE dflt END END AS txt
  FROM v
)
SELECT experiment_id, configuration_id, string_agg(txt, ' ' ORDER BY position) AS flags
FROM t GROUP BY experiment_id, configuration_id
