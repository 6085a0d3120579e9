SELECT *, avg(volatility_abs) OVER w AS range_mean, stddev_samp(volatility_abs) OVER w AS range_std,
       range_mean + 2 * range_std AS threshold,
       coalesce(volatility_abs > threshold + 1e-9, false) AS is_spike
FROM ${daily_windows}
WINDOW w AS (PARTITION BY symbol)
