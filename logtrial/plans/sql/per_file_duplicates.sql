-- Per file: rows, rows shipped twice, and lines equal to the line before them.
WITH d AS (SELECT DISTINCT source, line_no, line FROM access_lines),
r AS (
  SELECT c.source, count(DISTINCT c.line_no) AS resent
  FROM d c JOIN d p ON c.source = p.source AND c.line_no = p.line_no + 1 AND c.line = p.line
  WHERE c.line <> ''
  GROUP BY c.source
)
SELECT a.source, a.rows, a.rows - b.pairs AS repeated_rows, coalesce(r.resent, 0) AS resent
FROM (SELECT source, count(*) AS rows FROM access_lines GROUP BY source) a
JOIN (SELECT source, count(*) AS pairs FROM d GROUP BY source) b ON a.source = b.source
LEFT JOIN r ON a.source = r.source
