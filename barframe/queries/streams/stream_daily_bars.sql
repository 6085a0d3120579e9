FROM ${intraday_to_daily}
