WITH store AS (
    SELECT symbol, date, seq, [open, high, low, close, adj_close, volume] AS bar
    FROM ${dedupe_first}
    WHERE open + high + low + close IS NOT NULL AND volume > 0
), newest AS (
    SELECT symbol, date, seq, [open, high, low, close, adj_close, volume] AS bar
    FROM ${feed_messages}
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND is_valid
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, date)
), merged AS (
    SELECT symbol, date,
           CASE WHEN s.seq IS NULL THEN 'inserted'
                WHEN n.seq IS NOT NULL AND n.bar IS DISTINCT FROM s.bar THEN 'updated'
                ELSE 'unchanged' END AS action,
           coalesce(n.seq, s.seq) AS seq, coalesce(n.bar, s.bar) AS bar
    FROM store AS s FULL JOIN newest AS n USING (symbol, date)
)
SELECT symbol, date, action, seq, bar[1] AS open, bar[2] AS high, bar[3] AS low, bar[4] AS close,
       bar[5] AS adj_close, bar[6] AS volume
FROM merged
