WITH repeated AS (
    SELECT symbol, n, close, next_close, unnest([5, 10, 20, 30, 50, 100, 200]) AS window_rows
    FROM ${daily_windows}
), sides AS (
    SELECT *, close > 1e-9 + avg(close) OVER (
        PARTITION BY symbol, window_rows ORDER BY n ROWS window_rows - 1 PRECEDING
    ) AS above
    FROM repeated
    QUALIFY n >= window_rows
), flips AS (
    SELECT *, above <> lag(above) OVER (PARTITION BY symbol, window_rows ORDER BY n) AS crossed
    FROM sides
)
SELECT symbol, window_rows, count(*) AS row_count, count(*) FILTER (above) AS above_rows,
       count(*) FILTER (crossed) AS crossovers, count(next_close) AS scored_rows,
       count(*) FILTER (if(above, next_close > close, next_close <= close)) AS hits
FROM flips
GROUP BY ALL
