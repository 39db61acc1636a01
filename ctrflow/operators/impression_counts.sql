SELECT seq, id, count(*) OVER (PARTITION BY device_id) AS device_id_count,
  count(*) OVER (PARTITION BY device_ip) AS device_ip_count, count(*) OVER (PARTITION BY (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END)) AS user_count,
  count(*) OVER (PARTITION BY (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END), hour) AS user_hour_count FROM impressions
