SELECT seq, CASE WHEN c > 1000 THEN 'device_ip-' || coalesce(device_ip, '') ELSE 'device_ip-less-' || c END AS token
FROM (SELECT seq, device_ip, count(*) OVER (PARTITION BY device_ip) AS c FROM impressions) t
