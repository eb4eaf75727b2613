-- Held-out cost per (experiment, configuration, test instance).
SELECT experiment_id, configuration_id, instance, min(seed) AS seed, avg(cost) AS cost
FROM (SELECT DISTINCT t.* FROM trials t JOIN instances i ON t.instance = i.instance WHERE i.split = 'test') d
WHERE cost IS NOT NULL
GROUP BY experiment_id, configuration_id, instance
