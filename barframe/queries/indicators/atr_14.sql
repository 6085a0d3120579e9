SELECT symbol, date, true_range, atr_14 FROM ${daily_windows}
