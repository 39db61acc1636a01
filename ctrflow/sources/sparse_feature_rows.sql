WITH l AS (SELECT file_name, line_no, string_split(trim(line, ' '), ' ') AS p FROM feature_lines
  WHERE starts_with(file_name, 'sp/') AND trim(line, ' ') <> '' AND NOT starts_with(trim(line, ' '), '#'))
SELECT file_name, line_no, p[1] AS id, CASE WHEN p[2] <> '' THEN TRY_CAST(p[2] AS INTEGER) END AS label,
  CASE WHEN starts_with(file_name, 'sp/bag.')
       THEN list_transform(p[3:], lambda x: {'field': TRY_CAST(split_part(x, ':', 1) AS INTEGER), 'index': TRY_CAST(split_part(x, ':', 2) AS INTEGER), 'value': TRY_CAST(split_part(x, ':', 3) AS DOUBLE)})
       ELSE list_transform(p[3:], lambda x, i: {'field': CAST(i AS INTEGER), 'index': TRY_CAST(x AS INTEGER), 'value': 1.0}) END AS features
FROM l
