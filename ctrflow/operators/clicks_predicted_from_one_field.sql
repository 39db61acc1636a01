WITH labelled AS (SELECT * REPLACE (right(hour, 2) AS hour) FROM impressions WHERE click IS NOT NULL),
pairs AS (
  SELECT field, coalesce(value, '') AS value, split, click
  FROM labelled UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, seq, split, click))))),
rate AS (SELECT avg(click) AS r FROM labelled WHERE split = 'train'),
trained AS (SELECT field, value, count(*) AS n, sum(click) AS c FROM pairs WHERE split = 'train' GROUP BY ALL),
scored AS (
  SELECT p.field, p.click, t.n IS NULL AS unseen, r,
         least(greatest((coalesce(t.c, 0) + r) / (coalesce(t.n, 0) + 1), 1e-15), 1 - 1e-15) AS p
  FROM pairs p CROSS JOIN rate LEFT JOIN trained t ON t.field = p.field AND t.value = p.value WHERE p.split = 'valid')
SELECT field, -avg(click * ln(p) + (1 - click) * ln(1 - p)) AS log_loss,
       -avg(click * ln(r) + (1 - click) * ln(1 - r)) AS baseline_loss, avg(unseen::INT) AS unseen_share
FROM scored GROUP BY field
