WITH raw_bars AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS seq, * REPLACE (date::VARCHAR AS date)
    FROM ${csv_ingest}
    QUALIFY file_id = max(file_id) OVER (PARTITION BY symbol)
)
SELECT symbol, date, file_id, open, high, low, close, adj_close, volume
FROM ${clean_bars} JOIN (SELECT DISTINCT symbol, file_id FROM raw_bars) USING (symbol)
