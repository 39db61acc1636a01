WITH d AS (SELECT field, count(DISTINCT value) AS n_distinct FROM (SELECT 'id' AS field, coalesce(CAST(id AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'click' AS field, coalesce(CAST(click AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'hour' AS field, coalesce(CAST(hour AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C1' AS field, coalesce(CAST(C1 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'banner_pos' AS field, coalesce(CAST(banner_pos AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'site_id' AS field, coalesce(CAST(site_id AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'site_domain' AS field, coalesce(CAST(site_domain AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'site_category' AS field, coalesce(CAST(site_category AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'app_id' AS field, coalesce(CAST(app_id AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'app_domain' AS field, coalesce(CAST(app_domain AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'app_category' AS field, coalesce(CAST(app_category AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'device_id' AS field, coalesce(CAST(device_id AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'device_ip' AS field, coalesce(CAST(device_ip AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'device_model' AS field, coalesce(CAST(device_model AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'device_type' AS field, coalesce(CAST(device_type AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'device_conn_type' AS field, coalesce(CAST(device_conn_type AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C14' AS field, coalesce(CAST(C14 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C15' AS field, coalesce(CAST(C15 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C16' AS field, coalesce(CAST(C16 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C17' AS field, coalesce(CAST(C17 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C18' AS field, coalesce(CAST(C18 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C19' AS field, coalesce(CAST(C19 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C20' AS field, coalesce(CAST(C20 AS VARCHAR), '') AS value FROM impressions UNION ALL SELECT 'C21' AS field, coalesce(CAST(C21 AS VARCHAR), '') AS value FROM impressions) v GROUP BY field)
SELECT field, n_distinct FROM d UNION ALL SELECT 'total', sum(n_distinct)::BIGINT FROM d
