WITH days AS (
    SELECT *, if(adj_close > 0 AND close > 0, adj_close / close, NULL) AS own FROM ${clean_bars}
), factors AS (
    SELECT *, coalesce(last_value(own IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date),
                       last_value(own IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date DESC),
                       1) AS factor
    FROM days
)
SELECT symbol, date, factor, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close,
       coalesce(abs(factor - lag(factor) OVER w) > 0.001 * lag(factor) OVER w, false)
           AS is_adjustment
FROM factors
WINDOW w AS (PARTITION BY symbol ORDER BY date)
