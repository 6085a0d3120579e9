SELECT symbol, date, seq, high - low AS volatility_abs, threshold
FROM ${stream_first_bars}
JOIN ${series_stats} USING (symbol)
JOIN (SELECT symbol, max(date) AS last_date FROM ${clean_bars} GROUP BY symbol) USING (symbol)
WHERE isodow(date) <= 5 AND date > last_date AND high - low > threshold + 1e-9
