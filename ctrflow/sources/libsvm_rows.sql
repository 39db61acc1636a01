WITH l AS (SELECT file_name, line_no, string_split_regex(trim(line, ' '), ' +') AS tok FROM feature_lines
  WHERE starts_with(file_name, 'svm/') AND trim(line, ' ') <> '' AND NOT starts_with(trim(line, ' '), '#')),
ok AS (SELECT *, tok[2:] AS items FROM l WHERE regexp_matches(tok[1], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))
SELECT file_name, line_no, CAST(tok[1] AS DOUBLE) AS label,
       list_transform(items, lambda x: CAST(split_part(x, ':', 1) AS INTEGER)) AS indices,
       list_transform(items, lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS "values"
FROM ok WHERE coalesce(list_bool_and(list_transform(items, lambda x: regexp_matches(x, '^[+-]?[0-9]+:[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))), true)
