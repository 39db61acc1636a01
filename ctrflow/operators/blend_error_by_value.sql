WITH scores AS (
  SELECT split_part(trim(regexp_replace(line, '\r$', '')), ',', 1) AS id,
         split_part(trim(regexp_replace(line, '\r$', '')), ',', 2) AS score
  FROM score_pool WHERE file_name LIKE 'pool/%'),
clipped AS (
  SELECT id, least(greatest(score::DOUBLE, 1e-15), 1 - 1e-15) AS s FROM scores
  WHERE regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND score::DOUBLE BETWEEN 0 AND 1),
blend AS (SELECT id, 1 / (1 + exp(-avg(ln(s / (1 - s))))) AS p FROM clipped GROUP BY id),
labelled AS (
  SELECT i.* EXCLUDE (id, hour, seq, split), b.p FROM impressions i JOIN blend b USING (id)
  WHERE i.split = 'valid' AND i.click IS NOT NULL),
pairs AS (
  SELECT field, coalesce(value, '') AS value, click, p, least(greatest(p, 1e-9), 1 - 1e-9) AS q
  FROM labelled UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (click, p)))))
SELECT field, value, count(*) AS n, avg(click) AS click_rate, avg(p) AS mean_p,
       -avg(click * ln(q) + (1 - click) * ln(1 - q)) AS log_loss
FROM pairs GROUP BY field, value
