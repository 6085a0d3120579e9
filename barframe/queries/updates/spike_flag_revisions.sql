SELECT symbol, date,
       CASE WHEN o.is_spike THEN 'withdrawn' WHEN NOT o.is_spike THEN 'raised' ELSE 'new' END
           AS revision,
       fresh.volatility_abs, s.threshold AS old_threshold, fresh.threshold AS new_threshold
FROM (WITH raw_bars AS MATERIALIZED (FROM ${history_and_feed}) FROM ${flagged_days}) AS fresh
LEFT JOIN ${volatility_spikes} AS o USING (symbol, date)
LEFT JOIN ${series_stats} AS s USING (symbol)
WHERE fresh.is_spike <> coalesce(o.is_spike, false)
