WITH r AS (SELECT *, (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END) AS usr, coalesce(device_id, '') <> 'a99f214a' AS identified FROM impressions),
uh AS (SELECT DISTINCT usr, hour FROM r),
pieces AS (SELECT usr, hour, string_agg(CAST(click AS VARCHAR), '' ORDER BY seq) AS piece
  FROM (SELECT usr, hour, seq, click, row_number() OVER (PARTITION BY usr, hour ORDER BY seq DESC) AS rn
        FROM r WHERE split = 'train' AND click IS NOT NULL) t WHERE rn <= 4 GROUP BY usr, hour),
hist AS (SELECT uh.usr, uh.hour, coalesce(string_agg(p.piece, '' ORDER BY p.hour), '') AS history
  FROM uh LEFT JOIN pieces p ON p.usr = uh.usr AND p.hour < uh.hour GROUP BY uh.usr, uh.hour)
SELECT r.seq, CASE WHEN count(*) OVER (PARTITION BY r.usr) > 30 THEN 'user_click_history-' || count(*) OVER (PARTITION BY r.usr)
  WHEN identified THEN 'user_click_history-' || count(*) OVER (PARTITION BY r.usr) || '-' || h.history
  ELSE 'user_click_history2-' || count(*) OVER (PARTITION BY r.usr) || '-' || h.history END AS token
FROM r JOIN hist h USING (usr, hour)
