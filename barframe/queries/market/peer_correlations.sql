WITH returns AS MATERIALIZED (FROM ${daily_returns} JOIN instruments USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, peer_group_id, count(*) AS common_days,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation
FROM returns AS a JOIN returns AS b USING (peer_group_id, date)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3 HAVING count(*) >= 60
