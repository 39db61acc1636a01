SELECT i.id, i.click, i.hour, i.C1, i.banner_pos, i.site_id, i.site_domain, i.site_category, i.app_id, i.app_domain,
       i.app_category, i.device_id, i.device_ip, i.device_model, i.device_type, i.device_conn_type, i.C14, i.C15, i.C16,
       i.C17, i.C18, i.C19, i.C20, i.C21, i.split, i.seq, count(*) OVER (PARTITION BY i.id) AS n_deliveries
FROM impressions i QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY i.seq) = 1
