SELECT s.symbol, s.date, release_id, (s.date - r.day)::INT AS days_after_release,
       coalesce(m.events, 0) AS macro_event_count,
       CASE WHEN release_id IS NOT NULL AND m.events > 0 THEN 'both'
            WHEN release_id IS NOT NULL THEN 'earnings'
            WHEN m.events > 0 THEN 'macro' ELSE 'none' END AS aligned_with
FROM ${volatility_spikes} AS s
LEFT JOIN ${dated_releases} AS r ON r.symbol = s.symbol AND r.day BETWEEN s.date - 3 AND s.date
LEFT JOIN (SELECT event_date, count(*) AS events FROM macro_events GROUP BY event_date) AS m
  ON m.event_date = s.date
WHERE s.is_spike
QUALIFY row_number() OVER (PARTITION BY s.symbol, s.date ORDER BY released_at DESC, release_id) = 1
