-- The calendar with each day's valid bar, or nulls.
SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY date) - 1)::INT AS day_index,
       close IS NOT NULL AS has_bar
FROM ${business_days}
LEFT JOIN ${keep_traded} USING (symbol, date)
