SELECT symbol, min(date) AS first_date, max(date) AS last_date
FROM ${keep_traded}
GROUP BY symbol
