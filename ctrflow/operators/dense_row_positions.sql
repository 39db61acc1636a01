SELECT seq, id, row_number() OVER (ORDER BY seq) - 1 AS idx FROM impressions
