SELECT symbol, date, sma_10, ma_close_30d, ma_vol_7d FROM ${daily_windows}
