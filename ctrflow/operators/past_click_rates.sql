WITH log AS (
  SELECT seq, id, dense_rank() OVER (ORDER BY hour) AS h, coalesce(click, 0) AS click,
         (split = 'train' AND click IS NOT NULL)::INT AS known,
         coalesce(if(site_id = '85f751fd', app_id, site_id), '') AS pub_id,
         coalesce(if(site_id = '85f751fd', app_domain, site_domain), '') AS pub_domain,
         coalesce(if(site_id = '85f751fd', app_category, site_category), '') AS pub_category,
         coalesce(banner_pos, '') AS banner_pos,
         coalesce(device_model, '') AS device_model,
         coalesce(device_conn_type, '') AS device_conn_type,
         coalesce(C14, '') AS C14,
         coalesce(C17, '') AS C17,
         coalesce(C20, '') AS C20,
         coalesce(C21, '') AS C21
  FROM impressions),
past AS (
  SELECT *, sum(known * click) OVER earlier / nullif(sum(known) OVER earlier, 0) AS r
  FROM log WINDOW earlier AS (ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, id,
       (coalesce(sum(known * click) OVER (PARTITION BY pub_id ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY pub_id ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS pub_id_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY pub_domain ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY pub_domain ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS pub_domain_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY pub_category ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY pub_category ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS pub_category_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY banner_pos ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY banner_pos ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS banner_pos_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY device_model ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY device_model ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS device_model_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY device_conn_type ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY device_conn_type ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS device_conn_type_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY C14 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY C14 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS C14_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY C17 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY C17 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS C17_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY C20 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY C20 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS C20_rate,
       (coalesce(sum(known * click) OVER (PARTITION BY C21 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + r) / (coalesce(sum(known) OVER (PARTITION BY C21 ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1) AS C21_rate
FROM past
