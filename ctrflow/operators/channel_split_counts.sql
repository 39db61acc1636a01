WITH f AS (SELECT * FROM (VALUES ('app'), ('site')) c(channel), (VALUES ('train'), ('valid')) s(split)),
a AS (SELECT CASE WHEN (coalesce(site_id, '') = '85f751fd') THEN 'app' ELSE 'site' END AS channel, split, count(*) AS n_rows,
             count(*) FILTER (WHERE click = 1) AS n_clicks FROM impressions GROUP BY 1, 2)
SELECT f.channel, f.split, coalesce(n_rows, 0) AS n_rows, coalesce(n_clicks, 0) AS n_clicks FROM f LEFT JOIN a USING (channel, split)
