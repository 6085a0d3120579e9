SELECT symbol, date, std_20, bb_upper, bb_lower FROM ${daily_windows}
