SELECT feature, year(date)::INT AS year, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM ${feature_values}
GROUP BY 1, 2
