SELECT symbol, date, rsi_14,
       CASE WHEN rsi_14 > 70 + 1e-9 THEN 'overbought' WHEN rsi_14 < 30 - 1e-9 THEN 'oversold'
            ELSE 'neutral' END AS zone
FROM ${daily_trend}
