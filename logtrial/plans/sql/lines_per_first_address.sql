-- Lines per first IPv4-looking address over the visible *.txt files of all input sets.
SELECT word, count(*) AS count
FROM (
  SELECT nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word
  FROM access_lines
  WHERE suffix(source, '.txt') AND NOT starts_with(source, '_') AND NOT starts_with(source, '.')
) t
WHERE word IS NOT NULL
GROUP BY word
