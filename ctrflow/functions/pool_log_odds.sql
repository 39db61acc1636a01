WITH pool AS (
  SELECT regexp_extract(file_name, '^pool/(.*?)(\.prd)?$', 1) AS model, line_no,
         split_part(t, ',', 1) AS id, CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) AS p
  FROM (SELECT file_name, line_no, trim(regexp_replace(line, '\r$', ''), ' ') AS t FROM score_pool
        WHERE starts_with(file_name, 'pool/')) s
  WHERE strpos(t, ',') > 0 AND regexp_matches(substr(t, strpos(t, ',') + 1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    AND CAST(substr(t, strpos(t, ',') + 1) AS DOUBLE) BETWEEN 0 AND 1) SELECT model, line_no, p, ln(least(greatest(p, 1e-15), 1 - 1e-15) / (1 - least(greatest(p, 1e-15), 1 - 1e-15))) AS logit, 1 / (1 + exp(-ln(least(greatest(p, 1e-15), 1 - 1e-15) / (1 - least(greatest(p, 1e-15), 1 - 1e-15))))) AS back FROM pool
