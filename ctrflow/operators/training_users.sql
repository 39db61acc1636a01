SELECT (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END) AS "user", count(*) AS n_rows FROM impressions WHERE split = 'train' GROUP BY 1
