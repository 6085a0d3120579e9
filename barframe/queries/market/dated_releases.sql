SELECT release_id, symbol, released_at,
       timezone(coalesce(time_zone, 'UTC'), released_at)::DATE AS day
FROM earnings_releases LEFT JOIN ${symbol_time_zones} USING (symbol)
