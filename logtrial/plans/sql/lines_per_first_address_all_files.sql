-- Lines per first IPv4-looking address over every file of every input set.
SELECT word, count(*) AS count
FROM (SELECT nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word FROM access_lines) t
WHERE word IS NOT NULL
GROUP BY word
