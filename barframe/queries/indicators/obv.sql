SELECT symbol, date, signed_volume, obv FROM ${daily_windows}
