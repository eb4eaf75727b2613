-- Each configuration row's settings without unset entries, memory value with one 'G'.
SELECT experiment_id, configuration_id,
       map_from_entries(list_transform(
         list_filter(map_entries(parameters), lambda e: e.value IS NOT NULL AND e.value <> ''),
         lambda e: {'key': e.key, 'value': CASE WHEN e.key = 'executorMemory' AND NOT suffix(e.value, 'G') THEN e.value || 'G' ELSE e.value END}
       )) AS parameters
FROM configurations
