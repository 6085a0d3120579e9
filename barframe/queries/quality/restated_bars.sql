SELECT symbol, date, count(*) AS copies,
       count(DISTINCT [open, high, low, close, adj_close, volume]) AS versions,
       first(close ORDER BY seq) AS first_close, last(close ORDER BY seq) AS latest_close,
       bool_or(is_valid) AND NOT first(is_valid ORDER BY seq) AS good_copy_lost
FROM ${typed_bars}
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date HAVING versions > 1
