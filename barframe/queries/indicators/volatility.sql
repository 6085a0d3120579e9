SELECT symbol, date, volatility_abs, volatility_pct FROM ${daily_windows}
