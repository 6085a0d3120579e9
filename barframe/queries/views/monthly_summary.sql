SELECT symbol, last_day(c.date) AS date,
       first(close ORDER BY c.date) AS close_first, last(close ORDER BY c.date) AS close_last,
       avg(close) AS close_mean, sum(volume) AS volume_sum
FROM ${clean_bars} AS c
GROUP BY 1, 2
