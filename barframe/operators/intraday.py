"""Cleaning, indicators and daily aggregation for intraday bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barframe.functions.windows import Series
from barframe.operators.cleaning import (
    cast_measures,
    deduplicate_by_arrival,
    filter_valid,
)
from barframe.operators.instruments import with_local_date
from barframe.operators.long_series import BLOCK_ROWS, with_indicators_in_blocks
from barframe.schemas import BAR_KEY

INTRADAY = Series(time="bar_time")
INTRADAY_INDICATORS = (
    "sma_10",
    "ema_10",
    "rsi_14",
    "macd",
    "macd_signal",
    "atr_14",
    "obv",
)


def deduplicate_intraday_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the first arrival per symbol and ``bar_time``, valid or not. Supports streaming."""
    return deduplicate_by_arrival(cast_measures(raw_bars), series=INTRADAY)


def aggregate_to_daily(dated_bars: DataFrame) -> DataFrame:
    """Aggregate deduplicated bars to one bar per symbol and ``date``, ignoring invalid bars."""
    return (
        filter_valid(dated_bars)
        .groupBy(*BAR_KEY)
        .agg(
            expr("min_by(open, bar_time) AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("max_by(close, bar_time) AS close"),
            expr("sum(volume) AS volume"),
            expr("count(*) AS bar_count"),
        )
    )


def daily_bars(raw_bars: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Build daily bars from raw intraday bars, using each exchange's local date."""
    return aggregate_to_daily(
        with_local_date(deduplicate_intraday_bars(raw_bars), time_zones, "bar_time")
    )


def bar_indicators(raw_bars: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute indicators per intraday bar. Series continue across days and are not gap-filled."""
    bars = filter_valid(deduplicate_intraday_bars(raw_bars))
    return with_indicators_in_blocks(bars, INTRADAY, block_rows).selectExpr(
        "seq", "symbol", "bar_no", "close", *INTRADAY_INDICATORS
    )
