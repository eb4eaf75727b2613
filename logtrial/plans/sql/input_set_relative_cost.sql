-- Per input set: successful trials and mean cost relative to their experiment's mean.
WITH ok AS (SELECT DISTINCT * FROM trials WHERE execution_status AND cost IS NOT NULL),
m AS (SELECT experiment_id, avg(cost) AS mu FROM ok GROUP BY experiment_id)
SELECT ok.instance, i.split, count(*) AS trials, avg(ok.cost / m.mu) AS mean_rel
FROM ok JOIN m USING (experiment_id) LEFT JOIN instances i ON ok.instance = i.instance
GROUP BY ok.instance, i.split
