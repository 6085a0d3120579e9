-- The recurrence itself, row by row and without truncation, over a table
-- series(symbol, n, close) that the including statement provides.
WITH RECURSIVE means AS (
    SELECT symbol, n, close AS e10, close AS e12, close AS e26, 0::DOUBLE AS signal
    FROM series WHERE n = 1
    UNION ALL
    SELECT symbol, n, e10, e12, e26,
           signal + (e12 - e26 - signal) * (2 / 10) / (1 - pow(8 / 10, n))
    FROM (
        SELECT s.symbol, s.n, m.signal,
               m.e10 + (s.close - m.e10) * (2 / 11) / (1 - pow(9 / 11, s.n)) AS e10,
               m.e12 + (s.close - m.e12) * (2 / 13) / (1 - pow(11 / 13, s.n)) AS e12,
               m.e26 + (s.close - m.e26) * (2 / 27) / (1 - pow(25 / 27, s.n)) AS e26
        FROM means AS m JOIN series AS s ON s.symbol = m.symbol AND s.n = m.n + 1
    )
)
SELECT symbol, n, e10 AS ema_10, e12 AS ema_12, e26 AS ema_26, e12 - e26 AS macd,
       signal AS macd_signal
FROM means
