SELECT seq, CASE WHEN c > 30 THEN 'smooth_user_hour_count-0' ELSE 'smooth_user_hour_count-' || c END AS token
FROM (SELECT seq, count(*) OVER (PARTITION BY (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END), hour) AS c FROM impressions) t
