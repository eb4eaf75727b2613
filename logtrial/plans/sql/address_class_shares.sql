-- Lines per input set by first-address class: private, public, invalid, none.
WITH a AS (
  SELECT instance, nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS ip FROM access_lines
),
v AS (
  SELECT instance, ip,
         ip IS NOT NULL AND regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') AS ok
  FROM a
),
n AS (
  SELECT instance, ip, ok,
         CASE WHEN ok THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                         + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
  FROM v
),
c AS (
  SELECT instance,
         CASE WHEN ip IS NULL THEN 'none' WHEN NOT ok THEN 'invalid'
              WHEN (n BETWEEN 0 AND 16777215 OR n BETWEEN 167772160 AND 184549375 OR n BETWEEN 2130706432 AND 2147483647
                    OR n BETWEEN 2851995648 AND 2852061183 OR n BETWEEN 2886729728 AND 2887778303
                    OR (n BETWEEN 3221225472 AND 3221225727 AND n NOT IN (3221225481, 3221225482))
                    OR n BETWEEN 3221225984 AND 3221226239 OR n BETWEEN 3232235520 AND 3232301055
                    OR n BETWEEN 3323068416 AND 3323199487 OR n BETWEEN 3325256704 AND 3325256959
                    OR n BETWEEN 3405803776 AND 3405804031 OR n BETWEEN 4026531840 AND 4294967295)
              THEN 'private' ELSE 'public' END AS cls
  FROM n
)
SELECT instance,
       count(*) FILTER (WHERE cls = 'private') AS private,
       count(*) FILTER (WHERE cls = 'public') AS public,
       count(*) FILTER (WHERE cls = 'invalid') AS invalid,
       count(*) FILTER (WHERE cls = 'none') AS none
FROM c GROUP BY instance
