WITH pairs AS (
  SELECT day, field, coalesce(value, '') AS value
  FROM (SELECT * EXCLUDE (id, click, hour, split, seq), left(hour, 6) AS day FROM impressions)
  UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE day)))),
counts AS (SELECT day, field, value, count(*) AS n FROM pairs GROUP BY ALL),
days AS (SELECT DISTINCT day FROM pairs),
grid AS (
  SELECT d.day, c.field, c.value, coalesce(sum(c.n) FILTER (c.day = d.day), 0) AS n, coalesce(sum(c.n) FILTER (c.day < d.day), 0) AS past
  FROM days d JOIN counts c ON c.day <= d.day WHERE d.day > (SELECT min(day) FROM days) GROUP BY ALL),
shares AS (
  SELECT day, field, n / sum(n) OVER w AS a, past / sum(past) OVER w AS b FROM grid WINDOW w AS (PARTITION BY day, field))
SELECT day, field, sum(if(a > 0, a * ln(2 * a / (a + b)), 0) + if(b > 0, b * ln(2 * b / (a + b)), 0)) / 2 AS drift,
       sum(if(b = 0, a, 0)) AS new_share
FROM shares GROUP BY day, field
