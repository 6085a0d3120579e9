WITH pairs AS (
    SELECT date, a.close / lag(a.close) OVER w - 1 AS gain,
           lag(f.close - ma_close_30d > 1e-9) OVER w AS is_held
    FROM ${feature_table} AS f JOIN ${adjusted_bars} AS a USING (symbol, date)
    WHERE volume > 0 AND f.close > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), dates AS (
    SELECT date, count(*) AS symbol_count, count(*) FILTER (is_held) AS held_count,
           avg(gain) AS market_return, avg(if(is_held, gain, 0)) AS strategy_return
    FROM pairs
    WHERE is_held IS NOT NULL
    GROUP BY date
), equities AS (
    SELECT *, product(1 + market_return) OVER (ORDER BY date) AS market_equity,
           product(1 + strategy_return) OVER (ORDER BY date) AS strategy_equity
    FROM dates
)
SELECT *, 1 - strategy_equity / greatest(1, max(strategy_equity) OVER (ORDER BY date)) AS drawdown
FROM equities
