-- Department file lines by file and position, a final carriage return removed.
SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS value FROM dept_lines
