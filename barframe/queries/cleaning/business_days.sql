SELECT symbol, date
FROM (
    SELECT symbol, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM ${date_bounds}
)
WHERE isodow(date) <= 5
