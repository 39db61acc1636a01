WITH v AS (SELECT CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app' ELSE 'site' END AS channel, seq, click,
  row_number() OVER (PARTITION BY CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app' ELSE 'site' END ORDER BY seq) - 1 AS k FROM impressions WHERE split = 'valid'),
s AS (SELECT regexp_extract(file_name, '^out/bag\.(app|site)\.out$', 1) AS channel,
  row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS k,
  CASE WHEN regexp_matches(trim(regexp_replace(line, '\r$', ''), ' '), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(regexp_replace(line, '\r$', ''), ' ') AS DOUBLE) END AS p
  FROM score_pool WHERE file_name IN ('out/bag.app.out', 'out/bag.site.out')),
pairs AS (SELECT v.channel, v.click, CASE WHEN s.k IS NULL THEN 0.0 ELSE s.p END AS p FROM v LEFT JOIN s USING (channel, k))
SELECT coalesce(channel, 'all') AS channel, count(*) AS n, avg(-(click * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - click) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
FROM pairs WHERE p IS NOT NULL AND click IS NOT NULL GROUP BY ROLLUP (channel)
