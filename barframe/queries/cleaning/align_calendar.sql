SELECT symbol, date, day_index, has_bar, close, volume FROM ${calendar_bars}
