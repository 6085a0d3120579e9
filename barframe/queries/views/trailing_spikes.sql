SELECT symbol, date, volatility_abs,
       avg(volatility_abs) OVER w + 2 * stddev_samp(volatility_abs) OVER w AS trailing_threshold,
       coalesce(volatility_abs > trailing_threshold + 1e-9, false) AS is_trailing_spike, is_spike
FROM ${volatility_spikes}
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
