-- Flat-named attributes of each counted address (word, network, ..., netmask).
SELECT ip AS word, network, version, is_private, broadcast, network_address AS net_address, subnet_mask AS netmask
FROM (
WITH words AS (
  SELECT DISTINCT nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS word
  FROM access_lines
  WHERE suffix(source, '.txt') AND NOT starts_with(source, '_') AND NOT starts_with(source, '.')
),
parsed AS (
  SELECT word,
         regexp_full_match(word, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') AS ok
  FROM words WHERE word IS NOT NULL
),
num AS (
  SELECT word, ok,
         CASE WHEN ok THEN CAST(split_part(word, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(word, '.', 2) AS BIGINT) * 65536
                         + CAST(split_part(word, '.', 3) AS BIGINT) * 256 + CAST(split_part(word, '.', 4) AS BIGINT) END AS n
  FROM parsed
)
SELECT word AS ip,
       CASE WHEN ok THEN word || '/32' END AS network,
       CASE WHEN ok THEN '4' END AS version,
       CASE WHEN NOT ok THEN NULL
            WHEN (n BETWEEN 0 AND 16777215 OR n BETWEEN 167772160 AND 184549375 OR n BETWEEN 2130706432 AND 2147483647
                  OR n BETWEEN 2851995648 AND 2852061183 OR n BETWEEN 2886729728 AND 2887778303
                  OR (n BETWEEN 3221225472 AND 3221225727 AND n NOT IN (3221225481, 3221225482))
                  OR n BETWEEN 3221225984 AND 3221226239 OR n BETWEEN 3232235520 AND 3232301055
                  OR n BETWEEN 3323068416 AND 3323199487 OR n BETWEEN 3325256704 AND 3325256959
                  OR n BETWEEN 3405803776 AND 3405804031 OR n BETWEEN 4026531840 AND 4294967295)
            THEN 'True' ELSE 'False' END AS is_private,
       CASE WHEN ok THEN word END AS broadcast,
       CASE WHEN ok THEN word END AS network_address,
       CASE WHEN ok THEN '255.255.255.255' END AS subnet_mask
FROM num
) d
