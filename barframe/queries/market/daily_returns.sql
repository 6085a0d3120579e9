SELECT symbol, date, close / lag_close_1d - 1 AS value
FROM ${daily_windows}
WHERE volume > 0 AND lag_volume_1d > 0 AND close > 0 AND lag_close_1d > 0
