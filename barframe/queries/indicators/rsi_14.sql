SELECT symbol, date, avg_gain, avg_loss, rsi_14 FROM ${daily_windows}
