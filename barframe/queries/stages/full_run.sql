WITH ingested AS MATERIALIZED (FROM ${csv_ingest}), raw_bars AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS seq, * REPLACE (date::VARCHAR AS date)
    FROM ingested
), amounts AS (
    SELECT 'raw' AS output_name, symbol, date, volume AS amount FROM ingested
    UNION ALL SELECT 'clean', symbol, date, close FROM ${clean_bars}
    UNION ALL SELECT 'features', symbol, date, ema_10 FROM ${feature_table}
    UNION ALL SELECT 'daily_trend', symbol, date, rsi_14 FROM ${daily_trend}
    UNION ALL SELECT 'volatility_spikes', symbol, date, is_spike::INT FROM ${volatility_spikes}
    UNION ALL SELECT 'weekly_summary', symbol, date, close_mean FROM ${weekly_summary}
    UNION ALL SELECT 'monthly_summary', symbol, date, close_mean FROM ${monthly_summary}
    UNION ALL SELECT 'training', symbol, date, target_up FROM ${training_set}
)
SELECT output_name, symbol, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, sum(amount) AS total
FROM amounts
GROUP BY ALL
