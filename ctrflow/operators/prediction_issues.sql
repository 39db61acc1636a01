WITH pool AS (
  SELECT regexp_extract(file_name, '^pool/(.*?)(\.prd)?$', 1) AS model, line_no,
         split_part(t, ',', 1) AS id, CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) AS p
  FROM (SELECT file_name, line_no, trim(regexp_replace(line, '\r$', ''), ' ') AS t FROM score_pool
        WHERE starts_with(file_name, 'pool/')) s
  WHERE strpos(t, ',') > 0 AND regexp_matches(substr(t, strpos(t, ',') + 1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    AND CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) BETWEEN 0 AND 1), m AS (SELECT DISTINCT model FROM segment_rules),
members AS (SELECT m.model, i.seq, i.id, i.split FROM m, impressions i
WHERE NOT EXISTS (SELECT 1 FROM segment_rules r WHERE r.model = m.model AND NOT (
  CASE r.kind WHEN 'A' THEN coalesce(starts_with(CASE r.field WHEN 'site_id' THEN i.site_id WHEN 'app_id' THEN i.app_id
       WHEN 'app_category' THEN i.app_category WHEN 'device_id' THEN i.device_id WHEN 'banner_pos' THEN i.banner_pos END, r.value), false)
  ELSE NOT coalesce(starts_with(CASE r.field WHEN 'site_id' THEN i.site_id WHEN 'app_id' THEN i.app_id
       WHEN 'app_category' THEN i.app_category WHEN 'device_id' THEN i.device_id WHEN 'banner_pos' THEN i.banner_pos END, r.value), false) END))),
valid AS (SELECT * FROM impressions WHERE split = 'valid'),
expected AS (SELECT DISTINCT model, id FROM (
  SELECT CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'base.app' ELSE 'base.site' END AS model, id FROM valid UNION ALL
  SELECT CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'bag.app' ELSE 'bag.site' END, id FROM valid UNION ALL
  SELECT model, id FROM members WHERE split = 'valid') e),
lines AS (SELECT model, id, count(*) AS n FROM pool GROUP BY model, id),
j AS (SELECT coalesce(l.model, e.model) AS model, coalesce(l.id, e.id) AS id, coalesce(l.n, 0) AS n, e.id IS NOT NULL AS exp
      FROM lines l FULL OUTER JOIN expected e ON l.model = e.model AND l.id = e.id)
SELECT model, id, 'missing' AS issue, n FROM j WHERE exp AND n = 0
UNION ALL SELECT model, id, 'repeated', n FROM j WHERE n > 1
UNION ALL SELECT model, id, 'unknown', n FROM j WHERE NOT exp AND n > 0
