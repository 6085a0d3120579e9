SELECT symbol, date, close, ma_close_30d, rsi_14
FROM ${daily_windows}
WHERE ma_close_30d IS NOT NULL AND rsi_14 IS NOT NULL
