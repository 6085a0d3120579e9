-- Every raw row with its day, its finite measures, and whether they make a valid bar.
SELECT measures.*, days.date, days.date_text,
       open + high + low + close + volume IS NOT NULL AS is_complete,
       is_complete AND volume > 0 AS is_valid
FROM ${cast_measures} AS measures
JOIN ${trading_date} AS days USING (seq)
