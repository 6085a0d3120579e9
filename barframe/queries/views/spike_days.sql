SELECT symbol, date, volatility_abs, (volatility_abs - range_mean) / range_std AS z_score,
       (date - lag(date) OVER (PARTITION BY symbol ORDER BY date))::INT AS days_since_previous
FROM ${flagged_days}
WHERE is_spike
