WITH pool AS (
  SELECT regexp_extract(file_name, '^pool/(.*?)(\.prd)?$', 1) AS model, line_no,
         split_part(t, ',', 1) AS id, CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) AS p
  FROM (SELECT file_name, line_no, trim(regexp_replace(line, '\r$', ''), ' ') AS t FROM score_pool
        WHERE starts_with(file_name, 'pool/')) s
  WHERE strpos(t, ',') > 0 AND regexp_matches(substr(t, strpos(t, ',') + 1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    AND CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) BETWEEN 0 AND 1), labels AS (SELECT id, CAST(click AS DOUBLE) AS y FROM impressions WHERE split = 'valid' AND click IS NOT NULL)
SELECT 'bag.app' AS candidate, 'base.app' AS baseline, count(*) AS n, round(avg(-(y * ln(least(greatest(c.p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(c.p, 1e-15), 1 - 1e-15)))), 5) AS candidate_loss,
       round(avg(-(y * ln(least(greatest(b.p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(b.p, 1e-15), 1 - 1e-15)))), 5) AS baseline_loss
FROM pool c JOIN pool b ON c.id = b.id JOIN labels l ON l.id = c.id WHERE c.model = 'bag.app' AND b.model = 'base.app'
