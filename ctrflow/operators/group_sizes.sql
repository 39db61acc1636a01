SELECT CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app' ELSE 'site' END AS channel,
  CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN coalesce(device_id, '') ELSE coalesce(device_ip, '') || '-' || coalesce(device_model, '') END AS group_key,
  count(*) AS n, count(*) < 100 AS bagged FROM impressions GROUP BY 1, 2
