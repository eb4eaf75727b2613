-- The keyed store after upserting fresh per-address counts.
WITH fresh AS (
  SELECT word, count(*) AS count
  FROM (
    SELECT nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word
    FROM access_lines
    WHERE suffix(source, '.txt') AND NOT starts_with(source, '_') AND NOT starts_with(source, '.')
  ) t WHERE word IS NOT NULL GROUP BY word
)
SELECT s.word, s.count FROM ip_hit_store s WHERE s.word NOT IN (SELECT word FROM fresh)
UNION ALL
SELECT word, count FROM fresh
