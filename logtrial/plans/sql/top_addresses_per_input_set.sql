-- The ten addresses with most lines per input set, ties by address text.
WITH hits AS (
  SELECT instance, word, count(*) AS count
  FROM (SELECT instance, nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word FROM access_lines) t
  WHERE word IS NOT NULL GROUP BY instance, word
),
ranked AS (
  SELECT instance, word, count, row_number() OVER (PARTITION BY instance ORDER BY count DESC, word ASC) AS rank FROM hits
)
SELECT instance, CAST(rank AS INTEGER) AS rank, word, count FROM ranked WHERE rank <= 10
