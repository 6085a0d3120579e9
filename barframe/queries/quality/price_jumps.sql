WITH moves AS (
    SELECT *, lag(close) OVER w AS previous_close, close / previous_close AS ratio,
           if(adj_close > 0 AND lag(adj_close) OVER w > 0, adj_close / lag(adj_close) OVER w, NULL)
               AS adjusted_ratio
    FROM ${clean_bars}
    WHERE volume > 0 AND close > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, previous_close, close, ratio,
       CASE WHEN adjusted_ratio IS NULL THEN 'unknown'
            WHEN adjusted_ratio >= 1.25 OR adjusted_ratio * 1.25 <= 1 THEN 'market'
            ELSE 'adjustment' END AS cause
FROM moves
WHERE ratio >= 1.25 OR ratio * 1.25 <= 1
