-- Log rows of the training input sets.
SELECT a.instance, a.source, a.line_no, a.line
FROM access_lines a JOIN instances i ON a.instance = i.instance
WHERE i.split = 'training'
