WITH bars AS (
    SELECT seq, symbol, timezone(coalesce(time_zone, 'UTC'), bar_time)::DATE AS date
    FROM intraday_bars LEFT JOIN ${symbol_time_zones} USING (symbol)
    WHERE symbol IS NOT NULL AND bar_time IS NOT NULL
), traded AS (
    FROM ${feature_table} WHERE volume > 0
)
SELECT seq, b.symbol, b.date, t.date AS feature_date, (b.date - t.date)::INT AS age_days,
       close AS daily_close, ma_close_30d, rsi_14, macd, macd_signal, bb_upper, bb_lower, atr_14
FROM bars AS b ASOF LEFT JOIN traded AS t ON b.symbol = t.symbol AND b.date > t.date
