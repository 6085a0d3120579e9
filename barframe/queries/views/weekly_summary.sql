SELECT symbol, date_trunc('week', c.date)::DATE + 6 AS date,
       first(close ORDER BY c.date) AS close_first, last(close ORDER BY c.date) AS close_last,
       avg(close) AS close_mean, sum(volume) AS volume_sum, max(high - low) AS volatility_abs_max
FROM ${clean_bars} AS c
GROUP BY 1, 2
