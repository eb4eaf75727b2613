-- Raw single-space tokens per file, empty pieces and case kept.
SELECT source, word, count(*) AS count
FROM (SELECT source, unnest(string_split(line, ' ')) AS word FROM corpus_lines) t
GROUP BY source, word
