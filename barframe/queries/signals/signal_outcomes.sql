WITH numbered AS MATERIALIZED (FROM ${numbered_days}), returns AS (
    SELECT signal_name, horizon, later.close / s.close - 1 AS value
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM ${indicator_signals} WHERE close > 0) AS s
    JOIN numbered AS today USING (symbol, date)
    JOIN numbered AS later ON later.symbol = s.symbol AND later.n = today.n + horizon
)
SELECT signal_name, horizon, count(*) AS signal_count, count(*) FILTER (value > 1e-9) AS up_count,
       avg(value) AS mean_return, median(value) AS median_return
FROM returns
GROUP BY ALL
