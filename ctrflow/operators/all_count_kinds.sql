SELECT 'device_id' AS kind, device_id AS key, NULL::VARCHAR AS hour, count(*) AS n FROM impressions GROUP BY 2
UNION ALL SELECT 'device_ip', device_ip, NULL, count(*) FROM impressions GROUP BY 2
UNION ALL SELECT 'user', (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END), NULL, count(*) FROM impressions GROUP BY 2
UNION ALL SELECT 'user_hour', (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END), hour, count(*) FROM impressions GROUP BY 2, 3
