-- Addresses on at least 1% of the lines that carry an address, with exact counts.
WITH hits AS (
  SELECT word, count(*) AS c
  FROM (SELECT nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word FROM access_lines) t
  WHERE word IS NOT NULL GROUP BY word
)
SELECT word, c AS est_count FROM hits WHERE c >= 0.01 * (SELECT sum(c) FROM hits)
