-- First IPv4-looking text of every log line (null when none).
SELECT source, line_no, nullif(regexp_extract(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '') AS ip
FROM access_lines
