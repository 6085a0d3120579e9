SELECT symbol, date, seq, open, high, low, close, adj_close, volume
FROM ${first_feed_messages}
WHERE is_valid
