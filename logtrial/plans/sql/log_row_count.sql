-- Number of log rows, repeats and blank rows included.
SELECT count(*) AS n FROM access_lines
