SELECT seq, 'hour-' || right(hour, 2) AS hour_token, 'hour-' || left(hour, length(hour) - 2) AS day_token FROM impressions
