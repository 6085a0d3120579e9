-- Rebuilds the whole series for every run, as a symbol of its own with the run's date in front.
WITH arrivals AS MATERIALIZED (
    SELECT *, timezone('UTC', received_at)::DATE AS run_date FROM ${history_and_feed}
), raw_bars AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY a.seq) AS seq, r.run_date::VARCHAR || r.symbol AS symbol,
           a.* EXCLUDE (seq, symbol)
    FROM (SELECT DISTINCT symbol, run_date FROM arrivals WHERE run_date IS NOT NULL) AS r
    JOIN arrivals AS a ON a.symbol = r.symbol AND coalesce(a.run_date <= r.run_date, true)
)
SELECT d.symbol[:10]::DATE AS run_date, d.symbol[11:] AS symbol, date, n AS row_count, close,
       ma_close_30d, rsi_14
FROM ${daily_windows} AS d
WHERE next_close IS NULL
