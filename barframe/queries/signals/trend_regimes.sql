WITH sides AS (
    SELECT *, if(close > ma_close_30d + 1e-9, 'above', 'below') AS side FROM ${daily_trend}
), runs AS (
    SELECT *, date = max(date) OVER (PARTITION BY symbol) AS is_last,
           row_number() OVER (PARTITION BY symbol ORDER BY date)
               - row_number() OVER (PARTITION BY symbol, side ORDER BY date) AS run
    FROM sides
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, side, count(*) AS row_count,
       first(close ORDER BY date) AS close_first, last(close ORDER BY date) AS close_last,
       max(abs(close - ma_close_30d)) AS peak_gap, bool_or(is_last) AS is_current
FROM runs
GROUP BY symbol, side, run
