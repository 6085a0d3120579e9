WITH series AS MATERIALIZED (FROM ${numbered_days})
FROM ${window_indicators} JOIN ${exponential_means} USING (symbol, n)
