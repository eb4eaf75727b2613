-- Trials used and left, and running wall seconds, after each instance of an experiment.
WITH d AS (SELECT DISTINCT * FROM trials),
s AS (
  SELECT experiment_id, instance_id, count(*) AS trials,
         sum(date_diff('microsecond', begin_ts, end_ts) / 1000000.0) AS secs
  FROM d GROUP BY experiment_id, instance_id
)
SELECT experiment_id, instance_id, trials,
       sum(trials) OVER w AS used, 300 - sum(trials) OVER w AS remaining, sum(secs) OVER w AS wall_seconds
FROM s
WINDOW w AS (PARTITION BY experiment_id ORDER BY instance_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
