SELECT * FROM ${feed_messages}
WHERE symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq) = 1
