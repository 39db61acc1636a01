SELECT (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END) AS "user", hour, count(*) AS n FROM impressions GROUP BY 1, 2
