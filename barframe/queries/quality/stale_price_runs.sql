SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bar_count, close,
       sum(volume) AS volume_sum
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
                  - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS run
    FROM ${clean_bars}
    WHERE volume > 0
)
GROUP BY symbol, close, run HAVING count(*) >= 5
