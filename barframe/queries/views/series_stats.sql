SELECT symbol, count(*) AS row_count, avg(high - low) AS range_mean,
       stddev_samp(high - low) AS range_std, range_mean + 2 * range_std AS threshold
FROM ${clean_bars}
GROUP BY symbol
