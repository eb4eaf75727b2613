-- Files of each input set with line counts and whether the name ends in .txt.
SELECT instance, source, count(*) AS lines, suffix(source, '.txt') AS has_txt
FROM access_lines GROUP BY instance, source
