SELECT seq, id, CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app' ELSE 'site' END AS channel,
  CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_id ELSE site_id END AS pub_id, CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_domain ELSE site_domain END AS pub_domain,
  CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN app_category ELSE site_category END AS pub_category FROM impressions
