SELECT file_name, line_no, split_part(t, ' ', 1) AS label FROM (SELECT file_name, line_no, trim(line, ' ') AS t FROM feature_lines) x
WHERE t <> '' AND NOT starts_with(t, '#') AND NOT regexp_matches(split_part(t, ' ', 1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
