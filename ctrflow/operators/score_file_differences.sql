WITH pool AS (
  SELECT regexp_extract(file_name, '^pool/(.*?)(\.prd)?$', 1) AS model, line_no,
         split_part(t, ',', 1) AS id, CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) AS p
  FROM (SELECT file_name, line_no, trim(regexp_replace(line, '\r$', ''), ' ') AS t FROM score_pool
        WHERE starts_with(file_name, 'pool/')) s
  WHERE strpos(t, ',') > 0 AND regexp_matches(substr(t, strpos(t, ',') + 1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    AND CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) BETWEEN 0 AND 1),
l AS (SELECT id, arg_max(p, line_no) AS left_p FROM pool WHERE model = 'base.app' GROUP BY id),
r AS (SELECT id, arg_max(p, line_no) AS right_p FROM pool WHERE model = 'bag.app' GROUP BY id)
SELECT coalesce(l.id, r.id) AS id, left_p, right_p, CASE WHEN right_p IS NULL THEN 'left_only' WHEN left_p IS NULL THEN 'right_only'
  WHEN left_p = right_p THEN 'same' ELSE 'changed' END AS status FROM l FULL OUTER JOIN r ON l.id = r.id
