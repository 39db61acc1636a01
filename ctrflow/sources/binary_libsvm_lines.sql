WITH l AS (SELECT file_name, line_no, string_split(trim(line, ' '), ' ') AS p FROM feature_lines
  WHERE starts_with(file_name, 'sp/base.') AND trim(line, ' ') <> '' AND NOT starts_with(trim(line, ' '), '#')),
r AS (SELECT file_name, line_no, CASE WHEN p[2] <> '' THEN TRY_CAST(p[2] AS INTEGER) END AS label,
        list_transform(p[3:], lambda x: TRY_CAST(x AS INTEGER) + 1) AS idx FROM l)
SELECT file_name, line_no, CAST(label AS VARCHAR) || ' ' || array_to_string(list_transform(list_sort(list_distinct(idx)),
  lambda d: CAST(d AS VARCHAR) || ':' || CAST(len(list_filter(idx, lambda x: x = d)) AS VARCHAR)), ' ') AS line
FROM r WHERE label IS NOT NULL
