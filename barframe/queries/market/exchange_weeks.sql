SELECT coalesce(i.exchange_code, 'unknown') AS exchange_code, date, symbol, volume_sum
FROM ${weekly_summary} LEFT JOIN instruments AS i USING (symbol)
