SELECT id, click, hour, C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category, device_id, device_ip, device_model, device_type, device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21, split, seq FROM impressions i WHERE split = 'train' OR (split = 'valid' AND EXISTS (
  SELECT 1 FROM impressions t WHERE t.split = 'train' AND (CASE WHEN coalesce(t.device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(t.device_id, '') ELSE 'ip-' || coalesce(t.device_ip, '') || '-' || coalesce(t.device_model, '') END) = (CASE WHEN coalesce(i.device_id, '') <> 'a99f214a' THEN 'id-' || coalesce(i.device_id, '') ELSE 'ip-' || coalesce(i.device_ip, '') || '-' || coalesce(i.device_model, '') END)))
