WITH rules AS (SELECT * FROM segment_rules),
m AS (SELECT DISTINCT model FROM rules)
SELECT m.model, i.seq, i.id, i.split FROM m, impressions i
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.model = m.model AND NOT (
  CASE r.kind WHEN 'A' THEN coalesce(starts_with(CASE r.field WHEN 'site_id' THEN i.site_id WHEN 'app_id' THEN i.app_id
       WHEN 'app_category' THEN i.app_category WHEN 'device_id' THEN i.device_id WHEN 'banner_pos' THEN i.banner_pos END, r.value), false)
  ELSE NOT coalesce(starts_with(CASE r.field WHEN 'site_id' THEN i.site_id WHEN 'app_id' THEN i.app_id
       WHEN 'app_category' THEN i.app_category WHEN 'device_id' THEN i.device_id WHEN 'banner_pos' THEN i.banner_pos END, r.value), false) END))
