WITH months AS (
    SELECT coalesce(sector, 'unknown') AS label, date, volume_sum,
           lag(close_last) OVER (PARTITION BY symbol ORDER BY date) AS previous,
           if(previous > 0, close_last / previous - 1, NULL) AS value
    FROM ${monthly_summary} LEFT JOIN instruments USING (symbol)
)
SELECT if(label IS NULL, 'market', 'sector') AS scope, coalesce(label, 'all') AS sector, date,
       count(*) AS symbol_count, sum(volume_sum) AS volume_sum, avg(value) AS mean_return,
       median(value) AS median_return
FROM months
GROUP BY GROUPING SETS ((label, date), (date))
