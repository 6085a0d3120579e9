WITH series AS MATERIALIZED (FROM ${numbered_days})
FROM ${window_indicators}
