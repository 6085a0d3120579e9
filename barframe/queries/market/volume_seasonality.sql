SELECT coalesce(i.exchange_code, 'unknown') AS exchange_code, (isodow(date) - 1)::INT AS weekday,
       CASE WHEN day(date) <= 3 THEN 'start' WHEN month(date + 3) <> month(date) THEN 'end'
            ELSE 'middle' END AS month_part,
       count(*) AS day_count, sum(volume) AS volume_sum, avg(share) AS mean_relative_volume
FROM (
    SELECT *, volume / avg(volume) OVER (PARTITION BY symbol, year(date)) AS share
    FROM ${clean_bars}
    WHERE volume > 0
)
LEFT JOIN instruments AS i USING (symbol)
GROUP BY 1, 2, 3
