WITH RECURSIVE bands AS MATERIALIZED (
    SELECT symbol, date, n, close, close - 3 * atr_14 AS lower, close + 3 * atr_14 AS upper
    FROM ${daily_windows}
), stops AS (
    SELECT symbol, date, n, 'long' AS side, lower AS stop_price, false AS is_reversal
    FROM bands WHERE n = 14
    UNION ALL
    SELECT symbol, date, n,
           if((side = 'long') <> broken, 'long', 'short'),
           CASE WHEN side = 'long' THEN if(broken, upper, greatest(stop_price, lower))
                ELSE if(broken, lower, least(stop_price, upper)) END,
           broken
    FROM (
        SELECT b.*, s.side, s.stop_price,
               if(s.side = 'long', b.close < s.stop_price - 1e-9, b.close > s.stop_price + 1e-9)
                   AS broken
        FROM stops AS s JOIN bands AS b ON b.symbol = s.symbol AND b.n = s.n + 1
    )
)
SELECT * EXCLUDE (n) FROM stops
