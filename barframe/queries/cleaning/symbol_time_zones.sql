SELECT symbol, time_zone
FROM instruments JOIN exchanges USING (exchange_code)
WHERE time_zone IN (SELECT name FROM pg_timezone_names())
