SELECT *, volume_sum / nullif(lag(volume_sum) OVER (PARTITION BY symbol ORDER BY date), 0)
              AS volume_ratio
FROM (
    SELECT symbol, date_trunc('week', c.date)::DATE + 6 AS date, sum(volume) AS volume_sum,
           count(*) FILTER (volume > 0)::INT AS traded_days
    FROM ${clean_bars} AS c
    GROUP BY 1, 2
)
