SELECT symbol, date, close, ma_close_30d, direction
FROM (SELECT *, if(close > ma_close_30d + 1e-9, 'up', 'down') AS direction FROM ${daily_trend})
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
