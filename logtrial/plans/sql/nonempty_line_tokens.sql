-- Tokens of each text line without the empty pieces, with their 0-based position among all pieces.
SELECT source, line_no, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM (SELECT source, line_no, string_split(line, ' ') AS toks FROM corpus_lines) t,
     LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i) g
WHERE toks[i] <> ''
