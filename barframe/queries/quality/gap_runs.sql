WITH days AS (
    SELECT *, max(n) OVER (PARTITION BY symbol) AS last_n FROM ${numbered_days}
), filled AS (
    SELECT symbol, date, n = last_n AS is_last,
           n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS gap,
           EXISTS (
               FROM instruments AS i JOIN exchange_holidays AS h USING (exchange_code)
               WHERE i.symbol = days.symbol AND h.holiday_date = days.date
           ) AS is_holiday
    FROM days
    WHERE volume = 0
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS gap_days,
       count(*) FILTER (is_holiday)::INT AS holiday_days,
       CASE WHEN bool_and(is_holiday) THEN 'holiday' WHEN bool_or(is_holiday) THEN 'mixed'
            ELSE 'missing' END AS cause,
       bool_or(is_last) AS is_trailing
FROM filled
GROUP BY symbol, gap
