SELECT seq, symbol, date AS date_text,
       CASE WHEN regexp_full_match(date[:10], '\d{4}-\d\d-\d\d') AND date[:4] <> '0000'
            THEN try_cast(date[:10] AS DATE) END AS date
FROM raw_bars
