WITH trades AS (
    SELECT symbol, date AS entry_date, close AS entry_close,
           lead(date) OVER w AS exit_date, lead(close) OVER w AS exit_close
    FROM ${trend_crossovers}
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
    QUALIFY direction = 'up'
)
SELECT t.*, (exit_date - entry_date)::INT AS days_held,
       if(entry_close > 0, exit_close / entry_close - 1, NULL) AS trade_return,
       min(c.close) AS lowest_close
FROM trades AS t
JOIN ${clean_bars} AS c
  ON c.symbol = t.symbol AND c.date BETWEEN entry_date AND coalesce(exit_date, DATE '9999-12-31')
GROUP BY ALL
