SELECT symbol, date_trunc('week', b.date)::DATE + 6 AS date, count(*) AS bar_count,
       sum(volume) AS volume_sum, first(close ORDER BY b.date) AS close_first,
       last(close ORDER BY b.date) AS close_last
FROM ${stream_first_bars} AS b
WHERE isodow(b.date) <= 5
GROUP BY 1, 2
