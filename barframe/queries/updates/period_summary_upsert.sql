SELECT grain, symbol, date,
       CASE WHEN o.close_first IS NULL THEN 'inserted'
            WHEN greatest(abs(n.close_first - o.close_first), abs(n.close_last - o.close_last),
                          abs(n.close_mean - o.close_mean), abs(n.volume_sum - o.volume_sum)) > 1e-9
            THEN 'updated' ELSE 'unchanged' END AS action,
       n.close_first, n.close_last, n.close_mean, n.volume_sum
FROM (WITH raw_bars AS MATERIALIZED (FROM ${history_and_feed}) FROM ${period_summaries}) AS n
LEFT JOIN ${period_summaries} AS o USING (grain, symbol, date)
