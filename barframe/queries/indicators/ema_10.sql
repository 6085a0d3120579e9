SELECT symbol, date, close, ema_10 FROM ${daily_indicators}
