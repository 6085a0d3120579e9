WITH flagged AS MATERIALIZED (
    SELECT *, min(date) OVER w AS first_date,
           avg(volume) FILTER (volume > 0) OVER w AS usual_volume
    FROM ${flagged_days}
    WINDOW w AS (PARTITION BY symbol)
), anchors AS (
    SELECT DISTINCT r.symbol, min(d.n) AS n
    FROM ${dated_releases} AS r
    JOIN flagged AS d ON d.symbol = r.symbol AND r.day BETWEEN d.first_date AND d.date
    GROUP BY r.symbol, r.release_id
)
SELECT (d.n - a.n)::INT AS row_offset, count(*) AS observations,
       count(*) FILTER (is_spike) AS spike_count, avg(volatility_pct) AS mean_volatility_pct,
       avg(volume / usual_volume) AS mean_volume_ratio
FROM anchors AS a JOIN flagged AS d ON d.symbol = a.symbol AND d.n BETWEEN a.n - 5 AND a.n + 5
WHERE volume > 0
GROUP BY 1
