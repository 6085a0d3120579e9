SELECT symbol, timezone(coalesce(time_zone, 'UTC'), bar_time)::DATE AS date,
       first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY bar_time) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM ${valid_intraday_bars}
LEFT JOIN ${symbol_time_zones} USING (symbol)
GROUP BY 1, 2
