SELECT symbol, date, seq, count(*) OVER (PARTITION BY symbol, date) AS copies,
       open, high, low, close, adj_close, volume
FROM ${typed_bars}
WHERE symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq) = 1
