SELECT seq, id, [
  'pub_id-' || coalesce(CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_id ELSE site_id END, ''),
  'pub_domain-' || coalesce(CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_domain ELSE site_domain END, ''),
  'pub_category-' || coalesce(CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_category ELSE site_category END, ''),
  'banner_pos-' || coalesce(banner_pos, ''), 'device_model-' || coalesce(device_model, ''),
  'device_conn_type-' || coalesce(device_conn_type, ''), 'C14-' || coalesce(C14, ''), 'C17-' || coalesce(C17, ''),
  'C20-' || coalesce(C20, ''), 'C21-' || coalesce(C21, '')] AS tokens FROM impressions
