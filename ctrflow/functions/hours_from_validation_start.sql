SELECT seq, hour, abs(date_diff('hour', strptime('20' || hour, '%Y%m%d%H'), TIMESTAMP '2026-03-04 00:00:00')) AS gap FROM impressions
