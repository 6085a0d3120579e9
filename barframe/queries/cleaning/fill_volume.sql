SELECT symbol, date, has_bar, coalesce(volume, 0) AS volume FROM ${calendar_bars}
