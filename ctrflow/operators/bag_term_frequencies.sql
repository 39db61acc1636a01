WITH v AS (SELECT field, value, count(*) AS n FROM (
  SELECT 'app_domain' AS field, coalesce(app_domain, '') AS value FROM impressions UNION ALL
  SELECT 'app_id', coalesce(app_id, '') FROM impressions UNION ALL
  SELECT 'site_domain', coalesce(site_domain, '') FROM impressions UNION ALL
  SELECT 'site_id', coalesce(site_id, '') FROM impressions) u GROUP BY field, value HAVING count(*) > 4), r AS (SELECT seq, CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app' ELSE 'site' END AS channel, (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN coalesce(device_id, '') ELSE coalesce(device_ip, '') || '-' || coalesce(device_model, '') END) AS group_key,
  CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app_id' ELSE 'site_id' END AS c1, CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_id ELSE site_id END AS v1,
  CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app_domain' ELSE 'site_domain' END AS c2, CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_domain ELSE site_domain END AS v2
  FROM impressions), t AS (SELECT r.*, CASE WHEN a.n IS NULL THEN c1 || '-less' WHEN a.n >= 100 THEN c1 || '-' || coalesce(v1, '') ELSE c1 || '-less-' || a.n END AS id_token, CASE WHEN b.n IS NULL THEN c2 || '-less' WHEN b.n >= 100 THEN c2 || '-' || coalesce(v2, '') ELSE c2 || '-less-' || b.n END AS domain_token
  FROM r LEFT JOIN v a ON a.field = r.c1 AND a.value = coalesce(r.v1, '')
         LEFT JOIN v b ON b.field = r.c2 AND b.value = coalesce(r.v2, '')),
sizes AS (SELECT channel, group_key, count(*) AS n FROM r GROUP BY channel, group_key),
terms AS (SELECT channel, group_key, field, token, count(*) AS tf FROM (
  SELECT channel, group_key, 'pub_id' AS field, id_token AS token FROM t UNION ALL
  SELECT channel, group_key, 'pub_domain', domain_token FROM t) x
  JOIN sizes USING (channel, group_key) WHERE sizes.n < 100 GROUP BY channel, group_key, field, token) SELECT channel, group_key, field, token, tf FROM terms
