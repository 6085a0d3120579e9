SELECT *, sum(advancers - decliners) OVER (PARTITION BY exchange_code ORDER BY date)::BIGINT
              AS advance_decline_line
FROM (
    SELECT coalesce(i.exchange_code, 'unknown') AS exchange_code, date, count(*) AS symbol_count,
           count(*) FILTER (close > lag_close_1d + 1e-9) AS advancers,
           count(*) FILTER (close < lag_close_1d - 1e-9) AS decliners,
           count(*) FILTER (close > ma_close_30d + 1e-9) AS above_trend,
           count(*) FILTER (rsi_14 > 70 + 1e-9) AS overbought,
           count(*) FILTER (rsi_14 < 30 - 1e-9) AS oversold,
           count(*) FILTER (is_spike) AS spike_count
    FROM ${flagged_days} LEFT JOIN instruments AS i USING (symbol)
    WHERE volume > 0
    GROUP BY 1, 2
)
