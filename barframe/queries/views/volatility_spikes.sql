SELECT symbol, date, volatility_abs, is_spike FROM ${flagged_days}
