SELECT *, if(lead(close) OVER (PARTITION BY symbol ORDER BY date) > close, 1, 0)::BIGINT
              AS target_up
FROM ${feature_table}
