-- The indicators that plain windows can state, over a table series(symbol, n, high, low, close,
-- volume, ...) that the including statement provides.
WITH moves AS (
    SELECT *, high - low AS volatility_abs, (high - low) / nullif(low, 0) AS volatility_pct,
           lag(close) OVER w AS lag_close_1d, lag(volume) OVER w AS lag_volume_1d,
           lead(close) OVER w AS next_close, lead(volume) OVER w AS next_volume,
           close - lag_close_1d AS close_diff, sign(close_diff) * volume AS signed_volume,
           greatest(high - low, abs(high - lag_close_1d), abs(low - lag_close_1d)) AS true_range
    FROM series
    WINDOW w AS (PARTITION BY symbol ORDER BY n)
)
SELECT *,
       if(n >= 10, avg(close) OVER (w ROWS 9 PRECEDING), NULL) AS sma_10,
       if(n >= 30, avg(close) OVER (w ROWS 29 PRECEDING), NULL) AS ma_close_30d,
       if(n >= 7, avg(volume) OVER (w ROWS 6 PRECEDING), NULL) AS ma_vol_7d,
       if(n >= 15, avg(greatest(close_diff, 0)) OVER (w ROWS 13 PRECEDING), NULL) AS avg_gain,
       if(n >= 15, avg(greatest(-close_diff, 0)) OVER (w ROWS 13 PRECEDING), NULL) AS avg_loss,
       100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_14,
       if(n >= 20, stddev_samp(close) OVER (w ROWS 19 PRECEDING), NULL) AS std_20,
       avg(close) OVER (w ROWS 19 PRECEDING) + 2 * std_20 AS bb_upper,
       avg(close) OVER (w ROWS 19 PRECEDING) - 2 * std_20 AS bb_lower,
       if(n >= 14, avg(true_range) OVER (w ROWS 13 PRECEDING), NULL) AS atr_14,
       sum(signed_volume) OVER w AS obv
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY n)
