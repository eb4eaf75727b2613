-- One row per single-space token of each text line, with its 0-based position; empty pieces kept.
SELECT source, line_no, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM (SELECT source, line_no, string_split(line, ' ') AS toks FROM corpus_lines) t,
     LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i) g
