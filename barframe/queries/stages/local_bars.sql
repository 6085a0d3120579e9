-- Every raw row with its zone, and as its date the local day of the instant that its text names.
SELECT * REPLACE (
    CASE WHEN date[:4] = '0000' THEN NULL
         WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN date
         WHEN regexp_full_match(
             date, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}[+-]([01]\d|2[0-3]):[0-5]\d'
         ) THEN timezone(time_zone, try_cast(date AS TIMESTAMPTZ))::DATE::VARCHAR END AS date
)
FROM (
    SELECT * REPLACE (coalesce(time_zone, 'UTC') AS time_zone)
    FROM raw_bars LEFT JOIN ${symbol_time_zones} USING (symbol)
)
