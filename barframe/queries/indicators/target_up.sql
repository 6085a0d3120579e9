SELECT symbol, date, close, next_close, if(next_close > close, 1, 0)::BIGINT AS target_up,
       CASE WHEN next_volume > 0 THEN 'traded' WHEN next_volume = 0 THEN 'filled'
            ELSE 'unknown' END AS label_basis
FROM ${daily_windows}
