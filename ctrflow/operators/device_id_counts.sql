SELECT device_id, count(*) AS n FROM impressions GROUP BY device_id
