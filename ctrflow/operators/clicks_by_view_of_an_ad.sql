WITH kept AS (SELECT * FROM impressions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
views AS (
  SELECT click, row_number() OVER seen AS view, first_value(click) OVER seen AS first_click
  FROM (SELECT *, CASE WHEN device_id <> 'a99f214a' THEN 'id-' || device_id
                       ELSE 'ip-' || coalesce(device_ip, '') || '-' || coalesce(device_model, '') END AS user_name FROM kept)
  WINDOW seen AS (PARTITION BY user_name, C14 ORDER BY hour, seq))
SELECT view, count(*) AS n, avg(click) AS click_rate, avg(first_click) AS first_click_rate FROM views GROUP BY view
