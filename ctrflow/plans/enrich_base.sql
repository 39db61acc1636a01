-- Enriched base table: accepted rows with counts over accepted rows of both
-- splits and the click history of identified users (self-join formulation).
WITH r AS (
  SELECT *,
         CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '')
              ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END AS usr,
         coalesce(device_id, '') <> 'a99f214a' AS identified,
         coalesce(site_id, '') = '85f751fd' AS is_app
  FROM impressions WHERE click IS NOT NULL
),
uh AS (SELECT DISTINCT usr, hour FROM r),
pieces AS (
  SELECT usr, hour, string_agg(CAST(click AS VARCHAR), '' ORDER BY seq) AS piece
  FROM (SELECT usr, hour, seq, click,
               row_number() OVER (PARTITION BY usr, hour ORDER BY seq DESC) AS rn
        FROM r WHERE split = 'train') t
  WHERE rn <= 4 GROUP BY usr, hour
),
hist AS (
  SELECT uh.usr, uh.hour, coalesce(string_agg(p.piece, '' ORDER BY p.hour), '') AS history
  FROM uh LEFT JOIN pieces p ON p.usr = uh.usr AND p.hour < uh.hour
  GROUP BY uh.usr, uh.hour
)
SELECT r.seq, r.split, CASE WHEN is_app THEN 'app' ELSE 'site' END AS channel,
       r.id, r.click, r.hour, r.banner_pos, r.device_id, r.device_ip, r.device_model,
       r.device_conn_type, r.C14, r.C17, r.C20, r.C21,
       CASE WHEN is_app THEN app_id ELSE site_id END AS pub_id,
       CASE WHEN is_app THEN app_domain ELSE site_domain END AS pub_domain,
       CASE WHEN is_app THEN app_category ELSE site_category END AS pub_category,
       count(*) OVER (PARTITION BY r.device_id) AS device_id_count,
       count(*) OVER (PARTITION BY r.device_ip) AS device_ip_count,
       count(*) OVER (PARTITION BY r.usr) AS user_count,
       count(*) OVER (PARTITION BY r.usr, r.hour) AS smooth_user_hour_count,
       CASE WHEN identified THEN h.history ELSE '' END AS user_click_history
FROM r JOIN hist h ON h.usr = r.usr AND h.hour = r.hour
