-- Network attributes of distinct address-field values of the form a.b.c.d or a.b.c.d/p.
WITH fields AS (
  SELECT instance, source, line_no, line,
         list_transform(regexp_extract_all(line, '("[^"]*"?[^ ]*|[^ ]*)( |$)', 1)[1:5],
                        lambda x: nullif(CASE WHEN starts_with(x, '"') THEN regexp_replace(x, '^"([^"]*)"?', '\1') ELSE x END, '')) AS c
  FROM access_lines
  WHERE NOT regexp_matches(line, '^\s*$')
),
f AS (
  SELECT instance, source, line_no, line, c[1] AS _c0, c[2] AS _c1, c[3] AS _c2, c[4] AS _c3, c[5] AS _c4,
         CASE WHEN c[3] IS NOT NULL THEN split_part(c[3], chr(9), 1) END AS ip,
         CASE WHEN c[4] IS NOT NULL AND c[5] IS NOT NULL AND regexp_full_match(c[4] || ' ' || c[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(c[4] || ' ' || c[5] AS TIMESTAMP) END AS ts
  FROM fields
),
vals AS (SELECT DISTINCT ip AS value FROM f WHERE ip IS NOT NULL),
shaped AS (
  SELECT value,
         CASE WHEN regexp_full_match(value, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}(/[0-9]{1,2})?')
              THEN CASE WHEN contains(value, '/') THEN CAST(split_part(value, '/', 2) AS INTEGER) ELSE 32 END END AS prefix,
         split_part(value, '/', 1) AS addr
  FROM vals
),
n AS (
  SELECT value, prefix,
         CAST(split_part(addr, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(addr, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(addr, '.', 3) AS BIGINT) * 256 + CAST(split_part(addr, '.', 4) AS BIGINT) AS num,
         4294967296 - (CAST(1 AS BIGINT) << (32 - prefix)) AS mask
  FROM shaped WHERE prefix IS NOT NULL AND prefix <= 32
),
m AS (SELECT value, prefix, num, mask, 4294967295 - mask AS host, (num & (4294967295 - mask)) = 0 AS ok FROM n)
SELECT value, prefix,
       CASE WHEN ok THEN concat_ws('.', (num & mask) >> 24, ((num & mask) >> 16) & 255, ((num & mask) >> 8) & 255, (num & mask) & 255) || '/' || prefix END AS network,
       CASE WHEN ok THEN concat_ws('.', (num & mask) >> 24, ((num & mask) >> 16) & 255, ((num & mask) >> 8) & 255, (num & mask) & 255) END AS network_address,
       CASE WHEN ok THEN concat_ws('.', (num | host) >> 24, ((num | host) >> 16) & 255, ((num | host) >> 8) & 255, (num | host) & 255) END AS broadcast,
       CASE WHEN ok THEN concat_ws('.', mask >> 24, (mask >> 16) & 255, (mask >> 8) & 255, mask & 255) END AS netmask
FROM m
