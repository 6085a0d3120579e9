"""Queries for indicator-based buy and sell signals and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import signals, trends
from barframe.operators.backtest import backtest_trend_strategy
from barframe.operators.features import with_average_true_range, with_moving_averages
from barframe.operators.stops import trailing_stops
from barframe.queries import inputs, views
from barframe.schemas import BAR_KEY


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the close crosses above or below its 30-day moving average."""
    return trends.find_crossovers(views.daily_trend(spark, data_dir))


def trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into runs by whether the close is above its 30-day moving average."""
    return trends.regimes(views.daily_trend(spark, data_dir))


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return from holding between each upward crossover and the next downward one."""
    return trends.crossover_trades(views.daily_trend(spark, data_dir))


def trend_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare moving average windows of 5 to 200 days by crossovers and next-day accuracy."""
    return trends.sweep_ma_windows(inputs.clean(spark, data_dir))


def trend_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 30-day trend signal on all symbols against an always-invested baseline."""
    return backtest_trend_strategy(with_moving_averages(inputs.clean(spark, data_dir)))


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, MACD, Bollinger Band and RSI signals as a single event table."""
    events_df = signals.signal_events(inputs.features(spark, data_dir))
    return events_df.selectExpr(*BAR_KEY, "signal_name", "close")


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 1-, 5- and 20-day forward returns per signal type across all symbols."""
    return signals.signal_outcomes(inputs.features(spark, data_dir))


def atr_trailing_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing stop three ATRs from the close that reverses when breached."""
    return trailing_stops(with_average_true_range(inputs.clean(spark, data_dir)))
