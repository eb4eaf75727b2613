-- Log rows that carry an IPv4-looking address.
SELECT instance, source, line_no, line FROM access_lines
WHERE regexp_matches(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
