-- The lines as they are.
SELECT line_id, value FROM dept_lines
