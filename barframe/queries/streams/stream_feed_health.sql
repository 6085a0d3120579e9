SELECT received_date, sum(copies)::BIGINT AS row_count, count(*) AS message_count,
       count(*) FILTER (symbol IS NULL OR date IS NULL OR NOT is_valid) AS unusable_count,
       count(*) FILTER (received_date - date > 1) AS late_count,
       max(received_date - date)::INT AS max_delay_days
FROM ${feed_messages}
JOIN (SELECT seq, count(*) AS copies FROM bar_updates GROUP BY seq) USING (seq)
GROUP BY received_date
