WITH zoned AS MATERIALIZED (FROM ${local_bars}), raw_bars AS (FROM zoned)
SELECT symbol, date, time_zone, if(c.volume > 0, f.seq, NULL) AS seq, c.* EXCLUDE (symbol, date)
FROM ${clean_bars} AS c
JOIN (SELECT DISTINCT symbol, time_zone FROM zoned) USING (symbol)
LEFT JOIN ${dedupe_first} AS f USING (symbol, date)
