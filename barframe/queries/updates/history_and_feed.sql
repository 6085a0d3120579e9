-- Both tables as one, renumbered so that the whole feed arrives after the history.
SELECT row_number() OVER (ORDER BY received_at IS NOT NULL, seq) AS seq, * EXCLUDE (seq)
FROM (FROM raw_bars UNION ALL BY NAME FROM bar_updates)
