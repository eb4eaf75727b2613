-- Each key of the store or the fresh counts with its refresh status.
WITH fresh AS (
  SELECT word, count(*) AS count
  FROM (
    SELECT nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word
    FROM access_lines
    WHERE suffix(source, '.txt') AND NOT starts_with(source, '_') AND NOT starts_with(source, '.')
  ) t WHERE word IS NOT NULL GROUP BY word
)
SELECT coalesce(s.word, f.word) AS word, s.count AS stored_count, f.count AS new_count,
       CASE WHEN s.word IS NULL THEN 'new'
            WHEN f.word IS NULL THEN 'stale'
            WHEN s.count IS NOT DISTINCT FROM f.count THEN 'unchanged'
            ELSE 'changed' END AS status
FROM ip_hit_store s FULL OUTER JOIN fresh f ON s.word = f.word
