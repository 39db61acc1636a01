WITH t AS (SELECT seq, [
  'pub_id-' || coalesce(CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_id ELSE site_id END, ''),
  'pub_domain-' || coalesce(CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_domain ELSE site_domain END, ''),
  'pub_category-' || coalesce(CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_category ELSE site_category END, ''),
  'banner_pos-' || coalesce(banner_pos, ''), 'device_model-' || coalesce(device_model, ''),
  'device_conn_type-' || coalesce(device_conn_type, ''), 'C14-' || coalesce(C14, ''), 'C17-' || coalesce(C17, ''),
  'C20-' || coalesce(C20, ''), 'C21-' || coalesce(C21, ''), 'hour-' || right(hour, 2)] AS tokens FROM impressions)
SELECT seq, tokens, list_transform(tokens, lambda tok: CAST(((list_reduce(list_prepend(0::BIGINT, flatten(list_transform(range(length(tok)), lambda i: CASE WHEN ord(substr(tok, i + 1, 1)) > 65535 THEN [55296 + ((ord(substr(tok, i + 1, 1)) - 65536) >> 10), 56320 + ((ord(substr(tok, i + 1, 1)) - 65536) & 1023)] ELSE [ord(substr(tok, i + 1, 1))] END))::BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296)) - CASE WHEN (list_reduce(list_prepend(0::BIGINT, flatten(list_transform(range(length(tok)), lambda i: CASE WHEN ord(substr(tok, i + 1, 1)) > 65535 THEN [55296 + ((ord(substr(tok, i + 1, 1)) - 65536) >> 10), 56320 + ((ord(substr(tok, i + 1, 1)) - 65536) & 1023)] ELSE [ord(substr(tok, i + 1, 1))] END))::BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296)) >= 2147483648 THEN 4294967296 ELSE 0 END) % 1000000 + 1000000 AS BIGINT) % 1000000) AS buckets FROM t
