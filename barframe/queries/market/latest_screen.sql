WITH latest AS (
    SELECT *, max(if(is_spike, date, NULL)) OVER (PARTITION BY symbol) AS last_spike_date
    FROM ${flagged_days}
    QUALIFY next_close IS NULL
), crossed AS (
    SELECT symbol, max(date) AS last_crossover_date, arg_max(direction, date) AS last_direction
    FROM ${trend_crossovers}
    GROUP BY symbol
)
SELECT symbol, instrument_name, sector, date, (max(date) OVER () - date)::INT AS days_stale,
       close, ma_close_30d, rsi_14, last_crossover_date, last_direction, last_spike_date
FROM latest LEFT JOIN crossed USING (symbol) LEFT JOIN instruments USING (symbol)
