SELECT seq, symbol, date_text,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN date IS NULL THEN 'bad_date'
            WHEN seq > min(seq) OVER (PARTITION BY symbol, date) THEN 'duplicate'
            WHEN NOT is_complete THEN 'incomplete'
            WHEN volume <= 0 THEN 'not_traded'
            WHEN isodow(date) > 5 THEN 'weekend' END AS reason
FROM ${typed_bars}
QUALIFY reason IS NOT NULL
