SELECT symbol, date, count(*) OVER w AS row_count, close, ema_10, macd, macd_signal, rsi_14,
       bb_upper, bb_lower, atr_14, obv
FROM ${incremental_refresh}
WINDOW w AS (PARTITION BY symbol)
QUALIFY date = max(date) OVER w
