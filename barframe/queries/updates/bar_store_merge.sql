WITH store AS (FROM ${dedupe_first})
SELECT symbol, date, 'history' AS origin, seq, open, high, low, close, adj_close, volume FROM store
UNION ALL
SELECT symbol, date, 'feed', seq, open, high, low, close, adj_close, volume
FROM ${first_feed_messages} ANTI JOIN store USING (symbol, date)
