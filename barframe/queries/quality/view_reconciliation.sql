WITH bars AS (
    SELECT symbol, sum(volume) AS valid_volume,
           sum(if(isodow(date) > 5, volume, 0)) AS weekend_volume
    FROM ${keep_traded}
    GROUP BY symbol
), d AS (
    SELECT symbol, sum(volume) AS total FROM ${clean_bars} GROUP BY symbol
), w AS (
    SELECT symbol, sum(volume_sum) AS total, count(*) FILTER (volume_sum = 0) AS dead
    FROM ${weekly_summary}
    GROUP BY symbol
), m AS (
    SELECT symbol, sum(volume_sum) AS total, count(*) FILTER (volume_sum = 0) AS dead
    FROM ${monthly_summary}
    GROUP BY symbol
)
SELECT bars.*, coalesce(d.total, 0) AS daily_volume, coalesce(w.total, 0) AS weekly_volume,
       coalesce(m.total, 0) AS monthly_volume, coalesce(w.dead, 0) AS dead_weeks,
       coalesce(m.dead, 0) AS dead_months
FROM bars LEFT JOIN d USING (symbol) LEFT JOIN w USING (symbol) LEFT JOIN m USING (symbol)
