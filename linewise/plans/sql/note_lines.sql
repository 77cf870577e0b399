-- Every note line value, unchanged.
SELECT value AS line FROM text_lines
