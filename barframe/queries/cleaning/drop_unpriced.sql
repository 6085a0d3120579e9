SELECT symbol, date, volume > 0 AS has_bar, open, high, low, close FROM ${clean_bars}
