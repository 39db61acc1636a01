SELECT seq, hour, strftime(strptime('20' || hour, '%Y%m%d%H') + INTERVAL 1 HOUR, '%y%m%d%H') AS shifted FROM impressions
