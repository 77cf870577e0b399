-- Every score line value, unchanged.
SELECT value AS line FROM score_lines
