SELECT seq, id, (CASE WHEN coalesce(device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(device_id, '') ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END) AS "user", coalesce(device_id, '') <> 'a99f214a' AS identified FROM impressions
