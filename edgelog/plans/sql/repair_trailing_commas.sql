SELECT DISTINCT object_name, line_no,
       regexp_replace(raw.line, ',[[:space:]]*\}[[:space:]]*$', '}') AS line,
       regexp_matches(raw.line, ',[[:space:]]*\}[[:space:]]*$') AS repaired
FROM log_lines raw
