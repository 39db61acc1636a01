WITH m AS (SELECT DISTINCT model FROM segment_rules),
members AS (SELECT m.model, i.seq, i.id, i.split FROM m, impressions i
WHERE NOT EXISTS (SELECT 1 FROM segment_rules r WHERE r.model = m.model AND NOT (
  CASE r.kind WHEN 'A' THEN coalesce(starts_with(CASE r.field WHEN 'site_id' THEN i.site_id WHEN 'app_id' THEN i.app_id
       WHEN 'app_category' THEN i.app_category WHEN 'device_id' THEN i.device_id WHEN 'banner_pos' THEN i.banner_pos END, r.value), false)
  ELSE NOT coalesce(starts_with(CASE r.field WHEN 'site_id' THEN i.site_id WHEN 'app_id' THEN i.app_id
       WHEN 'app_category' THEN i.app_category WHEN 'device_id' THEN i.device_id WHEN 'banner_pos' THEN i.banner_pos END, r.value), false) END))),
f AS (SELECT model, split FROM m, (VALUES ('train'), ('valid')) s(split)),
c AS (SELECT f.model, f.split, count(members.seq) AS n_rows FROM f LEFT JOIN members USING (model, split) GROUP BY f.model, f.split)
SELECT model, split, n_rows, min(n_rows) OVER (PARTITION BY model) > 0 AS trainable FROM c
