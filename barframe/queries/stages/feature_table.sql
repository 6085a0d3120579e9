SELECT symbol, date, open, high, low, close, adj_close, volume, volatility_abs, volatility_pct,
       sma_10, ema_10, ma_close_30d, ma_vol_7d, rsi_14, lag_close_1d, lag_volume_1d,
       month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday, macd, macd_signal,
       bb_upper, bb_lower, atr_14, obv, quarter(date)::INT AS quarter,
       dayofyear(date)::INT AS day_of_year
FROM ${daily_indicators}
