SELECT id, click, hour, C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category, device_id, device_ip, device_model, device_type, device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21, split, seq FROM impressions WHERE id IS NOT NULL AND id <> '' AND click IN (0, 1)
  AND regexp_matches(hour, '^[0-9]{8}$') AND split IN ('train', 'valid')
