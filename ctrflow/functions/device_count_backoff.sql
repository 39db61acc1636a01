SELECT seq, CASE WHEN c > 100 THEN 'device_id-' || c ELSE 'device_id-less-' || c END AS token
FROM (SELECT seq, count(*) OVER (PARTITION BY device_id) AS c FROM impressions) t
