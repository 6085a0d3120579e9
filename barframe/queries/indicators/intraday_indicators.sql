WITH series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS n
    FROM ${valid_intraday_bars}
)
SELECT seq, symbol, n AS bar_no, close, sma_10, ema_10, rsi_14, macd, macd_signal, atr_14, obv
FROM ${window_indicators} JOIN ${exponential_means} USING (symbol, n)
