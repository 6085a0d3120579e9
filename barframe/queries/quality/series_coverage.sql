WITH delivered AS (
    SELECT symbol, count(*) AS raw_rows, count(DISTINCT date) AS distinct_days
    FROM ${typed_bars}
    WHERE symbol IS NOT NULL
    GROUP BY symbol
), usable AS (
    SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
    FROM ${keep_traded}
    GROUP BY symbol
), cleaned AS (
    SELECT symbol, count(*) AS days FROM ${clean_bars} GROUP BY symbol
), gaps AS (
    SELECT symbol, sum(gap_days) AS filled, max(gap_days) AS longest
    FROM ${gap_runs}
    GROUP BY symbol
)
SELECT symbol, raw_rows, distinct_days, coalesce(bars, 0) AS valid_bars, first_date, last_date,
       coalesce(days, 0) AS clean_rows, coalesce(filled, 0)::BIGINT AS filled_rows,
       coalesce(longest, 0)::BIGINT AS longest_gap
FROM delivered
LEFT JOIN usable USING (symbol) LEFT JOIN cleaned USING (symbol) LEFT JOIN gaps USING (symbol)
