-- Lines of every visible text file with the file's base name.
SELECT source, line FROM corpus_lines WHERE NOT starts_with(source, '_') AND NOT starts_with(source, '.')
