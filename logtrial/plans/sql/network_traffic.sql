-- Lines and distinct valid first addresses of each /24 network.
WITH hits AS (SELECT regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AS ip FROM access_lines)
SELECT regexp_replace(ip, '[0-9]+$', '0/24') AS network, count(*) AS lines, count(DISTINCT ip) AS addresses
FROM hits
WHERE regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
GROUP BY 1
