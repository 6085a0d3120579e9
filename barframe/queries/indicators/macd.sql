SELECT symbol, date, ema_12, ema_26, macd, macd_signal FROM ${daily_indicators}
