-- Lines of the visible *.txt log files.
SELECT line FROM access_lines
WHERE suffix(source, '.txt') AND NOT starts_with(source, '_') AND NOT starts_with(source, '.')
