WITH conditions AS (
    SELECT symbol, date, close, unnest([
        {'signal_name': 'trend_up', 'holds': close > ma_close_30d + 1e-9},
        {'signal_name': 'trend_down', 'holds': ma_close_30d > close + 1e-9},
        {'signal_name': 'macd_up', 'holds': macd > macd_signal + 1e-9},
        {'signal_name': 'macd_down', 'holds': macd_signal > macd + 1e-9},
        {'signal_name': 'band_high', 'holds': close > bb_upper + 1e-9},
        {'signal_name': 'band_low', 'holds': bb_lower > close + 1e-9},
        {'signal_name': 'overbought', 'holds': rsi_14 > 70 + 1e-9},
        {'signal_name': 'oversold', 'holds': 30 > rsi_14 + 1e-9}
    ], recursive := true)
    FROM ${feature_table}
)
SELECT symbol, date, signal_name, close
FROM conditions
QUALIFY holds AND NOT lag(holds) OVER (PARTITION BY symbol, signal_name ORDER BY date)
