SELECT symbol, date, month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday,
       quarter(date)::INT AS quarter, dayofyear(date)::INT AS day_of_year,
       date_trunc('week', date)::DATE + 6 AS week_end, last_day(date) AS month_end
FROM ${clean_bars}
