SELECT *
FROM (
    SELECT * FROM intraday_bars
    WHERE symbol IS NOT NULL AND bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY seq) = 1
)
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND isfinite(volume) AND volume > 0
