SELECT symbol, date, lag_close_1d, lag_volume_1d, close_diff FROM ${daily_windows}
