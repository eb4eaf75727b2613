-- End minus begin of each trial in fractional seconds.
SELECT experiment_id, configuration_id, instance_id, date_diff('microsecond', begin_ts, end_ts) / 1000000.0 AS seconds
FROM trials
