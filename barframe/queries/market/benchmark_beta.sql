WITH returns AS MATERIALIZED (FROM ${daily_returns})
SELECT s.symbol, year(date)::INT AS year, count(*) AS pair_count,
       if(count(DISTINCT m.value) > 1, regr_slope(s.value, m.value), NULL) AS beta,
       if(count(DISTINCT m.value) > 1 AND count(DISTINCT s.value) > 1, corr(s.value, m.value), NULL)
           AS correlation
FROM returns AS s JOIN returns AS m USING (date)
WHERE m.symbol = 'ZOVUQ.NH' AND s.symbol <> m.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
