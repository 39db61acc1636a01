SELECT device_ip, count(*) AS n FROM impressions GROUP BY device_ip
