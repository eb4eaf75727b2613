-- Per configuration: trials, failures, lost costs, mean successful cost, busy seconds.
SELECT experiment_id, configuration_id, count(*) AS trials,
       count(*) FILTER (WHERE NOT execution_status) AS failed,
       count(*) FILTER (WHERE cost IS NULL) AS lost,
       avg(cost) FILTER (WHERE execution_status) AS mean_ok_cost,
       sum(date_diff('microsecond', begin_ts, end_ts) / 1000000.0) AS busy_seconds
FROM (SELECT DISTINCT * FROM trials) d
GROUP BY experiment_id, configuration_id
