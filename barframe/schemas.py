"""Column names and table schemas shared across the library."""

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
MEASURES = (*PRICES, "adj_close", "volume")
BAR_KEY = ("symbol", "date")
BAR_COLUMNS = (*BAR_KEY, *MEASURES)

# Engineered features, in the feature table's column order.
FEATURES = (
    "volatility_abs",
    "volatility_pct",
    "sma_10",
    "ema_10",
    "ma_close_30d",
    "ma_vol_7d",
    "rsi_14",
    "lag_close_1d",
    "lag_volume_1d",
    "month",
    "weekday",
    "macd",
    "macd_signal",
    "bb_upper",
    "bb_lower",
    "atr_14",
    "obv",
    "quarter",
    "day_of_year",
)
NUMERIC_COLUMNS = (*MEASURES, *FEATURES)
LABEL = "target_up"

_DAILY_BAR_SCHEMA = (
    "symbol STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adj_close DOUBLE, volume DOUBLE"
)

INPUT_SCHEMAS = {
    "raw_bars": f"seq BIGINT, {_DAILY_BAR_SCHEMA}",
    "bar_updates": f"seq BIGINT, received_at TIMESTAMP, {_DAILY_BAR_SCHEMA}",
    "bar_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP, content STRING",
    "intraday_bars": (
        "seq BIGINT, symbol STRING, bar_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, volume DOUBLE"
    ),
    "instruments": (
        "symbol STRING, instrument_name STRING, exchange_code STRING, sector STRING, "
        "peer_group_id BIGINT"
    ),
    "earnings_releases": "release_id BIGINT, symbol STRING, released_at TIMESTAMP, summary STRING",
    "exchanges": "exchange_code STRING, exchange_name STRING, time_zone STRING",
    "exchange_holidays": "exchange_code STRING, holiday_date DATE, holiday_name STRING",
    "macro_events": "event_id BIGINT, event_date DATE, kind STRING",
}

PARSED_LINES_SCHEMA = (
    "file_id BIGINT, line_no INT, symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, adj_close DOUBLE, volume DOUBLE, extras MAP<STRING, STRING>"
)
REJECTED_FILES_SCHEMA = "file_id BIGINT, file_name STRING, symbol STRING, reason STRING, missing_columns STRING"

_PERIOD_SUMMARY_SCHEMA = (
    "symbol STRING, date DATE, close_first DOUBLE, close_last DOUBLE, close_mean DOUBLE, "
    "volume_sum DOUBLE"
)

VIEW_SCHEMAS = {
    "daily_trend": "symbol STRING, date DATE, close DOUBLE, ma_close_30d DOUBLE, rsi_14 DOUBLE",
    "volatility_spikes": "symbol STRING, date DATE, volatility_abs DOUBLE, is_spike BOOLEAN",
    "weekly_summary": f"{_PERIOD_SUMMARY_SCHEMA}, volatility_abs_max DOUBLE",
    "monthly_summary": _PERIOD_SUMMARY_SCHEMA,
}
